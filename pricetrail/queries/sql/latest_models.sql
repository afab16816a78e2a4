-- The catalogue on the newest day.
-- uses: listed_models
SELECT model_id, provider, model_name, snapshot_date, context_length, max_completion_tokens,
    input_price_per_1m_tokens, output_price_per_1m_tokens, is_variable_pricing, is_free
FROM listed_models
