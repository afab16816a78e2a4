-- The model dimension summed up per provider.
-- uses: model_dimension
SELECT provider, count(*) AS model_count, count(*) FILTER (m.is_active) AS active_model_count,
    count(*) FILTER (m.is_active AND is_free) AS free_model_count,
    min(first_seen_date) AS first_seen_date, max(last_seen_date) AS last_seen_date,
    active_model_count > 0 AS is_active, sum(price_version_count)::BIGINT AS price_version_count,
    min(nullif(input_price_per_1m_tokens, 0)) FILTER (m.is_active) AS min_paid_input_price,
    max(nullif(input_price_per_1m_tokens, 0)) FILTER (m.is_active) AS max_paid_input_price
FROM model_dimension m
GROUP BY provider
