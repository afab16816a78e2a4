-- Prices now against two weeks earlier.
-- uses: compared = fortnight_prices, percent_changes
SELECT model_id, provider, compared_on, was_listed,
    old_input_price, new_input_price, input_price_change_pct,
    old_output_price, new_output_price, output_price_change_pct
FROM percent_changes
