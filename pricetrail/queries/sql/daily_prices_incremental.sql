-- The daily fact after the accepted batches.
-- uses: replacement_rows, model_snapshots = partition_overwrite, daily_prices
SELECT *, snapshot_date IN (SELECT snapshot_date FROM replacement_rows) AS refreshed
FROM daily_prices
