-- The state of each calendar day of the raw table.
-- uses: calendar_days
WITH days AS (
    SELECT calendar_day AS snapshot_date, count(model_id) AS row_count,
        count(DISTINCT source_file) AS source_files,
        count(model_id) - count(source_file || loaded_at) AS rows_without_lineage,
        max(loaded_at) AS last_loaded_at
    FROM calendar_days LEFT JOIN model_snapshots r ON r.snapshot_date = calendar_day
    GROUP BY calendar_day
)
SELECT *,
    nullif(row_count, 0) - lag(nullif(row_count, 0) IGNORE NULLS) OVER (ORDER BY snapshot_date)
        AS row_change,
    CASE
        WHEN row_count = 0 THEN 'missing'
        WHEN row_count < 50 THEN 'too_few'
        WHEN last_loaded_at::DATE > snapshot_date THEN 'late'
        ELSE 'ok'
    END AS status
FROM days
