-- The archive's manifest without its paths.
-- uses: check_responses
SELECT DISTINCT r.snapshot_date, r.shard_id, response_id, fetched_at AS ingested_at, source,
    record_count
FROM api_responses r JOIN check_responses USING (response_id)
WHERE verdict = 'ok'
QUALIFY rank() OVER (
    PARTITION BY r.snapshot_date, r.shard_id ORDER BY fetched_at DESC, response_id DESC
) = 1
