-- Each change once per side.
-- uses: price_changes
SELECT *, 'input' AS side, old_input_price AS old_price, new_input_price AS new_price,
    input_price_change_pct AS change_pct
FROM price_changes
UNION ALL
SELECT *, 'output', old_output_price, new_output_price, output_price_change_pct FROM price_changes
