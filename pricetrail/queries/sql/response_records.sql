-- Each element of the data list of each successful response.
WITH lists AS (
    SELECT DISTINCT * FROM api_responses
    WHERE http_status = 200 AND json_type(if(json_valid(body), body, NULL), '$.data') = 'ARRAY'
), elements AS (
    SELECT response_id, snapshot_date, shard_id,
        unnest(records) AS record, generate_subscripts(records, 1)::INT AS position
    FROM (SELECT *, if(json_valid(body), body, NULL) -> '$.data[*]' AS records FROM lists)
)
SELECT *,
    if(json_type(record, '$.id') = 'VARCHAR', nullif(record ->> '$.id', ''), NULL) AS model_id,
    model_id IS NULL AS missing_id,
    json_exists(record, '$.pricing') IS NOT TRUE AS missing_pricing
FROM elements
