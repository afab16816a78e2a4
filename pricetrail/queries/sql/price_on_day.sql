-- The price of each lookup by the daily fact.
-- uses: daily_prices, loaded_days
WITH dated AS (
    SELECT DISTINCT lookup_id, model_id,
        (SELECT max(day) FROM loaded_days WHERE day <= price_at::DATE) AS priced_on
    FROM price_lookups
)
SELECT dated.*, snapshot_date IS NOT NULL AS is_listed, input_price_per_1m_tokens,
    output_price_per_1m_tokens, blended_price_per_1m_tokens
FROM dated
LEFT JOIN daily_prices p ON p.model_id = dated.model_id AND snapshot_date = priced_on
