-- Every day from the first loaded one to the newest.
SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
    AS calendar_day
FROM model_snapshots
