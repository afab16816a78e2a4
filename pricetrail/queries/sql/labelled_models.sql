-- Staging with the blended price, pricing class and context tier of each row.
-- uses: staged_models
SELECT *,
    round(input_price_per_1m_tokens::DECIMAL(30, 6) * 0.75
        + output_price_per_1m_tokens::DECIMAL(30, 6) * 0.25, 6)::DECIMAL(18, 6)
        AS blended_price_per_1m_tokens,
    if(blended_price_per_1m_tokens > 0, blended_price_per_1m_tokens, NULL) AS paid_price,
    if(is_variable_pricing, 'variable', if(is_free, 'free', 'paid')) AS pricing_class,
    CASE
        WHEN context_length >= 1000000 THEN '1m_plus'
        WHEN context_length >= 200000 THEN '200k_1m'
        WHEN context_length >= 32000 THEN '32k_200k'
        WHEN context_length IS NOT NULL THEN 'under_32k'
        ELSE 'unknown'
    END AS context_tier,
    snapshot_date = max(snapshot_date) OVER () AS is_newest
FROM staged_models
