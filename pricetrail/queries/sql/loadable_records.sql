-- The raw table that the responses give, without lineage.
-- uses: archived_records
SELECT snapshot_date, model_id, raw_json, NULL::TIMESTAMP AS loaded_at
FROM archived_records
WHERE status = 'loaded'
