-- The rows of the last accepted batch of each day.
-- uses: check_load_batches
SELECT * EXCLUDE (batch_id) FROM pending_rows
WHERE batch_id IN (
    SELECT max(batch_id) FROM check_load_batches WHERE status = 'accepted' GROUP BY snapshot_date
)
