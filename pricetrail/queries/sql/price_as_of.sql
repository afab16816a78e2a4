-- The price of each lookup by the history.
-- uses: answered_lookups
SELECT lookup_id, model_id, price_at, status, version.valid_from,
    version.input_price_per_1m_tokens, version.output_price_per_1m_tokens,
    version.is_variable_pricing
FROM answered_lookups
