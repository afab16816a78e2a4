-- The rows with a price below zero.
-- uses: staged_models
SELECT table_name, model_id, snapshot_date, input_price_per_1m_tokens, output_price_per_1m_tokens
FROM (
    SELECT 'staged_models' AS table_name, * FROM staged_models
    UNION ALL BY NAME
    SELECT 'pricing_history' AS table_name, * FROM pricing_history
)
WHERE input_price_per_1m_tokens < 0 OR output_price_per_1m_tokens < 0
