-- What reloading does to each day that the responses span.
-- uses: archived_records
WITH requested AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
        AS snapshot_date
    FROM api_responses
), stored AS (
    SELECT snapshot_date, list(model_id) AS ids FROM model_snapshots GROUP BY ALL
), archived AS (
    SELECT snapshot_date, status, list(model_id) AS ids FROM archived_records GROUP BY ALL
), days AS (
    SELECT snapshot_date, status, coalesce(stored.ids, []) AS old_ids,
        if(status = 'loaded', archived.ids, old_ids) AS new_ids,
        len(list_intersect(old_ids, new_ids)) AS kept
    FROM requested LEFT JOIN stored USING (snapshot_date) LEFT JOIN archived USING (snapshot_date)
)
SELECT snapshot_date, coalesce(status, 'missing') AS status, len(old_ids) AS rows_before,
    len(new_ids) AS rows_after, rows_after - kept AS ids_added, rows_before - kept AS ids_dropped
FROM days
