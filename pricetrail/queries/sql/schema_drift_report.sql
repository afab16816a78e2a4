-- The fields of the first two levels with their types.
-- uses: loaded_days
WITH parents AS (
    SELECT model_id, snapshot_date, key AS field_path, type AS kind, value AS content
    FROM (SELECT *, if(json_valid(raw_json), raw_json, NULL) AS doc FROM model_snapshots),
        json_each(doc)
    WHERE json_type(doc) = 'OBJECT'
), fields AS (
    SELECT model_id, snapshot_date, field_path, kind FROM parents
    UNION ALL
    SELECT model_id, snapshot_date, field_path || '.' || key, type
    FROM parents, json_each(content)
    WHERE kind = 'OBJECT'
)
SELECT field_path,
    CASE
        WHEN kind IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(kind)
        WHEN kind = 'VARCHAR' THEN 'string'
        ELSE 'number'
    END AS json_type,
    count(DISTINCT (model_id, snapshot_date)) AS row_count, count(DISTINCT model_id) AS model_count,
    min(snapshot_date) AS first_seen_date, max(snapshot_date) AS last_seen_date,
    first_seen_date > (SELECT min(day) FROM loaded_days) AS is_new,
    last_seen_date < (SELECT max(day) FROM loaded_days) AS is_gone
FROM fields
GROUP BY 1, 2
