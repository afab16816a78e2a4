-- The history of the days that the responses give.
-- uses: model_snapshots = loadable_records, scd2_rebuild
SELECT * FROM scd2_rebuild
