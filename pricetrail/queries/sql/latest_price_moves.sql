-- The 100 newest cuts and increases.
-- uses: price_changes
SELECT row_number() OVER (ORDER BY changed_on DESC, price_change_id) AS position,
    price_change_id, model_id, provider, model_name, changed_on, change_type,
    old_input_price, new_input_price, input_price_change_pct,
    old_output_price, new_output_price, output_price_change_pct
FROM price_changes
WHERE change_type IN ('price_cut', 'price_increase')
QUALIFY position <= 100
