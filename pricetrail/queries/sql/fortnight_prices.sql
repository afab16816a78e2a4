-- The prices of each listed model now and at least 14 days earlier.
-- uses: staged_models, latest_models, loaded_days
WITH current AS (
    SELECT *, (SELECT max(day) FROM loaded_days WHERE day + 14 <= snapshot_date) AS compared_on
    FROM latest_models
)
SELECT n.model_id, n.provider, compared_on, o.model_id IS NOT NULL AS was_listed,
    o.input_price_per_1m_tokens AS old_input_price, n.input_price_per_1m_tokens AS new_input_price,
    o.output_price_per_1m_tokens AS old_output_price,
    n.output_price_per_1m_tokens AS new_output_price
FROM current n
LEFT JOIN staged_models o ON o.model_id = n.model_id AND o.snapshot_date = compared_on
