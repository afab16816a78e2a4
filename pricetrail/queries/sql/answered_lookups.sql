-- Each distinct lookup with the version in force and its cost in microdollars.
WITH matched AS (
    SELECT l.*, h AS candidate,
        CASE
            WHEN l.model_id IS NULL OR price_at IS NULL THEN 'invalid'
            WHEN l.model_id NOT IN (SELECT model_id FROM pricing_history) THEN 'unknown_model'
            WHEN valid_from IS NULL OR valid_to <= price_at THEN 'not_listed'
            ELSE 'listed'
        END AS status
    FROM (SELECT DISTINCT * FROM price_lookups) l
    ASOF LEFT JOIN pricing_history h ON l.model_id = h.model_id AND price_at >= valid_from
)
SELECT *,
    if(version.input_price_per_1m_tokens >= 0 AND version.output_price_per_1m_tokens >= 0,
        coalesce(input_tokens, 0) * version.input_price_per_1m_tokens::DECIMAL(38, 6)
        + coalesce(output_tokens, 0) * version.output_price_per_1m_tokens::DECIMAL(38, 6),
        NULL) AS cost
FROM (SELECT *, if(status = 'listed', candidate, NULL) AS version FROM matched)
