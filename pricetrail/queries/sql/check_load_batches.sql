-- The status of each load batch.
SELECT batch_id, min(p.snapshot_date) AS snapshot_date, count(*) AS row_count,
    count(*) - count(p.snapshot_date || model_id || raw_json) AS incomplete_rows,
    count(DISTINCT p.snapshot_date) AS day_count,
    count(model_id) - count(DISTINCT model_id) AS duplicate_ids,
    CASE
        WHEN incomplete_rows > 0 THEN 'missing_required'
        WHEN day_count > 1 THEN 'mixed_days'
        WHEN duplicate_ids > 0 THEN 'duplicate_ids'
        ELSE 'accepted'
    END AS status
FROM pending_rows p
GROUP BY batch_id
