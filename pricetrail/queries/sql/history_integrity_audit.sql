-- The rules that each version breaks.
-- uses: version_pairs
WITH tested AS (
    SELECT model_id, valid_from, valid_to,
        EXISTS (
            FROM pricing_history e
            WHERE e.model_id = v.model_id AND e.valid_from < v.valid_from
                AND e.valid_to > v.valid_from
        ) AS overlap,
        valid_to IS NULL AND later IS NOT NULL AS stale_open,
        valid_to <= valid_from AS empty_interval,
        earlier.valid_to = valid_from
            AND (input_price_per_1m_tokens, output_price_per_1m_tokens,
                context_length, max_completion_tokens, is_variable_pricing)::VARCHAR
            = (earlier.input_price_per_1m_tokens, earlier.output_price_per_1m_tokens,
                earlier.context_length, earlier.max_completion_tokens,
                earlier.is_variable_pricing)::VARCHAR AS no_change,
        -1 IN (sign(input_price_per_1m_tokens), sign(output_price_per_1m_tokens)) AS negative_price
    FROM version_pairs v
)
SELECT model_id, valid_from, issue, valid_to
FROM tested
UNPIVOT (is_broken FOR issue IN (overlap, stale_open, empty_interval, no_change, negative_price))
WHERE is_broken
