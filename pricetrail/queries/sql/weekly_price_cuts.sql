-- The cuts of the last seven days.
-- uses: pricing_history = scd2_rebuild, price_changes
SELECT price_change_id,
    row_number() OVER (ORDER BY input_price_change_pct NULLS LAST, price_change_id) AS position,
    model_id, provider, model_name, changed_on,
    old_input_price, new_input_price, input_price_change_pct,
    old_output_price, new_output_price, output_price_change_pct
FROM price_changes
WHERE change_type = 'price_cut'
    AND changed_on > (SELECT max(snapshot_date) - 7 FROM model_snapshots)
