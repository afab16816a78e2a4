-- The age of the newest load at 14:00 on each day.
WITH checks AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date) + 10, INTERVAL 1 DAY))
        + INTERVAL 14 HOUR AS checked_at
    FROM model_snapshots
), loads AS (
    SELECT checked_at,
        (SELECT max(loaded_at) FROM model_snapshots WHERE loaded_at <= checked_at) AS max_loaded_at
    FROM checks
)
SELECT *, (epoch_us(checked_at) - epoch_us(max_loaded_at)) // 1000000 AS age_seconds,
    CASE
        WHEN max_loaded_at IS NULL OR checked_at > max_loaded_at + INTERVAL 4 DAY THEN 'error'
        WHEN checked_at > max_loaded_at + INTERVAL 2 DAY THEN 'warn'
        ELSE 'pass'
    END AS status
FROM loads
