-- The four headline figures.
-- uses: listed_models
SELECT count(*) AS models_listed, count(*) FILTER (is_free) AS free_models,
    count(DISTINCT provider) AS providers,
    quantile_disc(input_price_per_1m_tokens, 0.5) FILTER (input_price_per_1m_tokens > 0)
        AS median_input_price
FROM listed_models
