-- The last 14 days of the providers that filters name.
-- uses: daily_prices
SELECT snapshot_date, model_id, provider, input_price_per_1m_tokens, output_price_per_1m_tokens,
    blended_price_per_1m_tokens
FROM daily_prices
WHERE snapshot_date > (SELECT max(snapshot_date) - 14 FROM daily_prices)
    AND provider IN (SELECT unnest(providers) FROM dashboard_filters)
