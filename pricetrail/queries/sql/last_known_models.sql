-- Every model as in its newest raw row, or failing that as in its last version.
-- uses: staged_models
SELECT model_id, provider, model_name,
    if(is_variable_pricing, 'variable', if(is_free, 'free', 'paid')) AS pricing_class,
    CASE
        WHEN context_length >= 1000000 THEN '1m_plus'
        WHEN context_length >= 200000 THEN '200k_1m'
        WHEN context_length >= 32000 THEN '32k_200k'
        WHEN context_length IS NOT NULL THEN 'under_32k'
        ELSE 'unknown'
    END AS context_tier
FROM (FROM staged_models UNION ALL BY NAME FROM pricing_history)
QUALIFY row_number() OVER (
    PARTITION BY model_id ORDER BY valid_from DESC NULLS FIRST, snapshot_date DESC
) = 1
