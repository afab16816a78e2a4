-- The raw days that begin after every stored version.
SELECT * FROM model_snapshots
WHERE snapshot_date::TIMESTAMP
    > (SELECT coalesce(max(valid_from), '-infinity') FROM pricing_history)
