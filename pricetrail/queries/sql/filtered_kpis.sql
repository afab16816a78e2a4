-- The headline figures per filter.
-- uses: catalog_search
SELECT filter_id, count(model_id) AS models_listed,
    count(*) FILTER (pricing_class = 'free') AS free_models,
    count(DISTINCT provider) AS providers,
    quantile_disc(input_price_per_1m_tokens, 0.5) FILTER (input_price_per_1m_tokens > 0)
        AS median_input_price
FROM dashboard_filters LEFT JOIN catalog_search USING (filter_id)
GROUP BY filter_id
