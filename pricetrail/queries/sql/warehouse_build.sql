-- Control totals of the seven tables of a build.
-- uses: staged_models, latest_models, pricing_history = scd2_apply, model_dimension
-- uses: daily_prices, price_changes, stream_provider_summary
SELECT table_name, provider, count(*) AS row_count, sum(price) AS price_sum, max(day) AS newest_day
FROM (
    SELECT 'staged_models', provider, input_price_per_1m_tokens, snapshot_date FROM staged_models
    UNION ALL
    SELECT 'latest_models', provider, input_price_per_1m_tokens, snapshot_date FROM latest_models
    UNION ALL
    SELECT 'history', provider, input_price_per_1m_tokens, snapshot_date FROM pricing_history
    UNION ALL
    SELECT 'model_dimension', provider, input_price_per_1m_tokens, last_seen_date
    FROM model_dimension
    UNION ALL
    SELECT 'daily_prices', provider, input_price_per_1m_tokens, snapshot_date FROM daily_prices
    UNION ALL
    SELECT 'price_changes', provider, new_input_price, changed_on FROM price_changes
    UNION ALL
    SELECT 'provider_daily_summary', provider, cheapest_paid_blended_price, snapshot_date
    FROM stream_provider_summary
) every_row (table_name, provider, price, day)
GROUP BY ALL
