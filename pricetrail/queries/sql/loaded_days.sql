-- Each loaded day with its neighbours among them.
SELECT day,
    (SELECT max(snapshot_date) FROM model_snapshots WHERE snapshot_date < day) AS day_before,
    (SELECT min(snapshot_date) FROM model_snapshots WHERE snapshot_date > day) AS day_after
FROM (SELECT DISTINCT snapshot_date AS day FROM model_snapshots)
