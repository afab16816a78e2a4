-- The history after every day that it missed.
-- uses: model_snapshots = missed_snapshots, scd2_rebuild
WITH first_run AS (
    SELECT min(valid_from) FROM scd2_rebuild
), continued AS (
    SELECT model_id, h.valid_from, n.valid_from AS absorbed_from, n.valid_to AS lasts_until
    FROM pricing_history h JOIN scd2_rebuild n USING (model_id)
    WHERE h.valid_to IS NULL AND n.valid_from = (FROM first_run)
        AND (h.input_price_per_1m_tokens, h.output_price_per_1m_tokens,
            h.context_length, h.max_completion_tokens, h.is_variable_pricing)::VARCHAR
        = (n.input_price_per_1m_tokens, n.output_price_per_1m_tokens,
            n.context_length, n.max_completion_tokens, n.is_variable_pricing)::VARCHAR
)
SELECT h.* REPLACE (
    if(absorbed_from IS NULL, coalesce(valid_to, (FROM first_run)), lasts_until) AS valid_to
)
FROM pricing_history h LEFT JOIN continued USING (model_id, valid_from)
UNION ALL
SELECT n.* FROM scd2_rebuild n
ANTI JOIN continued c ON n.model_id = c.model_id AND n.valid_from = c.absorbed_from
