-- The differences between consecutive loaded days, field by field.
-- uses: staged_models, loaded_days
WITH cells AS (
    SELECT model_id, provider, snapshot_date, key AS field, value::VARCHAR AS value
    FROM staged_models m, json_each(to_json(m))
    WHERE key NOT IN ('model_snapshot_id', 'snapshot_date', 'loaded_at')
), today AS (
    SELECT model_id, provider, day, day_before, field, value, true AS is_listed
    FROM cells JOIN loaded_days ON snapshot_date = day AND day_before IS NOT NULL
), yesterday AS (
    SELECT model_id, provider, day, day_before, field, value, true AS is_listed
    FROM cells JOIN loaded_days ON snapshot_date = day_before
)
SELECT day AS snapshot_date, model_id, day_before AS previous_date, provider,
    if(y.is_listed, if(t.is_listed, 'changed', 'removed'), 'added') AS change_kind,
    string_agg(field, ',' ORDER BY field) FILTER (y.is_listed AND t.is_listed) AS changed_fields
FROM today t FULL JOIN yesterday y USING (model_id, provider, day, day_before, field)
WHERE t.value IS DISTINCT FROM y.value
GROUP BY ALL
