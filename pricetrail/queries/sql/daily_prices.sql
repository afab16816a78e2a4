-- The daily fact.
-- uses: labelled_models
SELECT model_snapshot_id, snapshot_date, model_id, provider, context_length, max_completion_tokens,
    input_price_per_1m_tokens, output_price_per_1m_tokens, is_variable_pricing, is_free,
    blended_price_per_1m_tokens
FROM labelled_models
