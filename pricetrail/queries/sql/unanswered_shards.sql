-- The last try of each shard that never passed.
-- uses: shard_tries
SELECT snapshot_date, shard_id, tries AS responses, fetched_at AS last_fetched_at,
    verdict AS last_verdict, http_status AS last_http_status, source,
    coalesce(http_status = 429 OR http_status // 100 = 5, true) AS is_transient
FROM shard_tries
WHERE place = tries AND NOT has_passed
