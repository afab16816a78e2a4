-- The ids that the model dimension lacks.
-- uses: daily_prices, price_changes
SELECT child_table, model_id, count(*) AS orphan_rows
FROM (
    SELECT 'daily_prices' AS child_table, model_id FROM daily_prices
    UNION ALL SELECT 'price_changes', model_id FROM price_changes
    UNION ALL SELECT 'price_lookups', model_id FROM price_lookups
)
WHERE model_id IS NOT NULL AND model_id NOT IN (SELECT model_id FROM model_snapshots)
GROUP BY ALL
