-- The raw table after the accepted batches.
-- uses: replacement_rows
SELECT * FROM model_snapshots ANTI JOIN replacement_rows USING (snapshot_date)
UNION ALL BY NAME
SELECT * FROM replacement_rows
