-- Each model as last seen, with its number of days.
-- uses: model_dimension
SELECT model_id, provider, model_name, context_length, input_price_per_1m_tokens,
    output_price_per_1m_tokens, is_variable_pricing, is_free, first_seen_date, last_seen_date,
    (SELECT count(*) FROM model_snapshots r WHERE r.model_id = m.model_id) AS days_listed
FROM model_dimension m
