-- Every value of the four marts that the raw days give, but for the estimated median.
-- uses: pricing_history = scd2_rebuild, model_dimension, daily_prices, price_changes
-- uses: stream_provider_summary
SELECT table_name, row_key, unnest(json_keys(content)) AS column_name,
    unnest(json_extract(content, '$.*'))::VARCHAR AS value
FROM (
    SELECT 'model_dimension', model_id, to_json(m) FROM model_dimension m
    UNION ALL SELECT 'daily_prices', model_snapshot_id, to_json(d) FROM daily_prices d
    UNION ALL SELECT 'price_changes', price_change_id, to_json(c) FROM price_changes c
    UNION ALL
    SELECT 'provider_daily_summary', provider || '|' || snapshot_date, to_json(s)
    FROM stream_provider_summary s
) every_row (table_name, row_key, content)
