-- The versions in force at the close of each day.
-- uses: version_pairs
WITH days AS (
    SELECT unnest(generate_series(
        min(valid_from)::DATE, greatest(max(valid_from), max(valid_to))::DATE, INTERVAL 1 DAY
    )) + INTERVAL 1 DAY AS closes_at
    FROM pricing_history
), in_force AS (
    SELECT *, if(input_price_per_1m_tokens > 0, input_price_per_1m_tokens, NULL) AS price
    FROM days
    LEFT JOIN version_pairs ON valid_from <= closes_at
        AND closes_at < coalesce(least(valid_to, later.valid_from), 'infinity')
)
SELECT closes_at::DATE - 1 AS market_date, count(model_id) AS models_listed,
    count(*) FILTER (is_free) AS free_models,
    count(*) FILTER (is_variable_pricing) AS variable_models, count(price) AS paid_models,
    (((sum(price) * 2000000)::HUGEINT // count(price) + 1) // 2 * 0.000001)
        ::DECIMAL(18, 6) AS avg_paid_input_price
FROM in_force
GROUP BY closes_at
