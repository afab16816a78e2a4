-- How each day's shards and tries fared.
-- uses: shard_tries
SELECT snapshot_date,
    count(DISTINCT shard_id) AS shards,
    count(*) FILTER (place = 1 AND verdict = 'ok') AS passed_first_try,
    count(*) FILTER (place = 1 AND verdict != 'ok' AND has_passed) AS passed_on_retry,
    count(*) FILTER (place = 1 AND NOT has_passed) AS never_passed,
    count(*) AS responses,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status = 429) AS rate_limits,
    count(*) FILTER (http_status >= 500) AS server_errors,
    count(*) FILTER (verdict = 'http_error') - timeouts - rate_limits - server_errors AS refusals,
    count(*) FILTER (verdict NOT IN ('ok', 'http_error')) AS bad_bodies
FROM shard_tries
GROUP BY snapshot_date
