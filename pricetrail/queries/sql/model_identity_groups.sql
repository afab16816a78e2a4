-- The closure of links through shared names.
-- uses: staged_models, latest_models
WITH RECURSIVE names AS (
    SELECT DISTINCT model_id, regexp_extract(model_id, '^[^/]*') AS provider,
        nullif(lower(trim(model_name, ' ')), '') AS name
    FROM (
        SELECT model_id, model_name FROM staged_models
        UNION SELECT model_id, model_name FROM pricing_history
    )
), reach (model_id, other) AS (
    SELECT model_id, model_id FROM names
    UNION
    SELECT reach.model_id, b.model_id
    FROM reach JOIN names a ON a.model_id = other JOIN names b USING (provider, name)
)
SELECT model_id, min(other) AS group_id, count(*) AS group_size,
    min(other) FILTER (other IN (SELECT model_id FROM latest_models)) AS current_model_id
FROM reach
GROUP BY model_id
