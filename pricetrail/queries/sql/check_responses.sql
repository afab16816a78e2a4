-- The verdict on each response.
-- uses: response_records
WITH counted AS (
    SELECT response_id, count(*) AS records, count(*) FILTER (missing_id OR missing_pricing) AS bad
    FROM response_records
    GROUP BY ALL
), fetched AS (
    SELECT DISTINCT response_id, snapshot_date, shard_id, http_status,
        http_status = 200 AND json_type(if(json_valid(body), body, NULL), '$.data') = 'ARRAY'
            AS has_list
    FROM api_responses
)
SELECT response_id, snapshot_date, shard_id,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN has_list IS NOT TRUE THEN 'no_data_list'
        WHEN coalesce(records, 0) < 50 THEN 'too_few_records'
        WHEN bad > 0 THEN 'missing_fields'
        ELSE 'ok'
    END AS verdict,
    if(has_list, coalesce(records, 0), NULL) AS record_count,
    if(has_list, coalesce(bad, 0), NULL) AS bad_records
FROM fetched LEFT JOIN counted USING (response_id)
