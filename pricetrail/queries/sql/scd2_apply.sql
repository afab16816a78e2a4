-- The history after the newest day.
-- uses: latest_models
WITH run AS (
    SELECT max(snapshot_date)::TIMESTAMP AS moment FROM latest_models
    HAVING moment > ALL (SELECT valid_from FROM pricing_history)
), stored AS (
    SELECT *, valid_to IS NULL AND EXISTS (
        FROM latest_models m
        WHERE m.model_id = h.model_id
            AND (m.input_price_per_1m_tokens, m.output_price_per_1m_tokens,
                m.context_length, m.max_completion_tokens, m.is_variable_pricing)::VARCHAR
            = (h.input_price_per_1m_tokens, h.output_price_per_1m_tokens,
                h.context_length, h.max_completion_tokens, h.is_variable_pricing)::VARCHAR
    ) AS goes_on
    FROM pricing_history h
)
SELECT * EXCLUDE (goes_on) REPLACE (if(goes_on, NULL, coalesce(valid_to, (FROM run))) AS valid_to)
FROM stored
UNION ALL
SELECT *, (FROM run), NULL
FROM latest_models
WHERE EXISTS (FROM run) AND model_id NOT IN (SELECT model_id FROM stored WHERE goes_on)
