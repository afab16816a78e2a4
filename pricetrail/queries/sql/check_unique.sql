-- The keys that repeat within a batch.
SELECT batch_id, model_id || '|' || snapshot_date AS model_snapshot_id, count(*) AS occurrences,
    count(DISTINCT raw_json) AS distinct_records
FROM pending_rows
WHERE model_id IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
