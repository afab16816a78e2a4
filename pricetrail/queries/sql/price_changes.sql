-- The change fact.
-- uses: compared = version_prices, percent_changes
SELECT model_id || '|' || number AS price_change_id, model_id, provider, model_name,
    snapshot_date AS changed_on, number AS version_number,
    old_input_price, new_input_price, input_price_change_pct,
    old_output_price, new_output_price, output_price_change_pct,
    earlier.context_length AS old_context_length, context_length AS new_context_length,
    label AS change_type, valid_to IS NULL AS is_current_version
FROM percent_changes
