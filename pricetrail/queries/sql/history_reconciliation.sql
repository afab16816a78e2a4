-- Each loaded day against the versions in force at its last instant.
-- uses: staged_models, versions_in_force
WITH listed AS (
    SELECT snapshot_date, model_id, (input_price_per_1m_tokens, output_price_per_1m_tokens,
        context_length, max_completion_tokens, is_variable_pricing)::VARCHAR AS in_raw
    FROM staged_models
), recorded AS (
    SELECT d.snapshot_date, model_id, (input_price_per_1m_tokens, output_price_per_1m_tokens,
        context_length, max_completion_tokens, is_variable_pricing)::VARCHAR AS in_history
    FROM (SELECT DISTINCT snapshot_date FROM model_snapshots) d
    JOIN versions_in_force ON valid_from < d.snapshot_date + 1
        AND coalesce(valid_to, 'infinity') >= d.snapshot_date + 1
)
SELECT snapshot_date,
    count(*) FILTER (in_raw = in_history) AS agreeing_models,
    count(*) FILTER (in_raw != in_history) AS differing_models,
    count(*) FILTER (in_history IS NULL) AS only_in_raw,
    count(*) FILTER (in_raw IS NULL) AS only_in_history
FROM listed FULL JOIN recorded USING (snapshot_date, model_id)
GROUP BY ALL
