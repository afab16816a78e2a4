-- Each response with its verdict and its place among the tries of its day and shard.
-- uses: check_responses
SELECT *,
    row_number() OVER (shard ORDER BY fetched_at, response_id) AS place,
    count(*) OVER shard AS tries,
    bool_or(verdict = 'ok') OVER shard AS has_passed
FROM check_responses
JOIN (SELECT DISTINCT response_id, fetched_at, http_status, source FROM api_responses)
    USING (response_id)
WINDOW shard AS (PARTITION BY snapshot_date, shard_id)
