-- The nulls that load batches would bring into staging.
-- uses: model_snapshots = pending_snapshots, record_values
SELECT batch_id, snapshot_date, model_id, column_name, severity
FROM record_values, LATERAL (VALUES
    ('model_snapshot_id', 'error', model_id IS NULL OR snapshot_date IS NULL),
    ('snapshot_date', 'error', snapshot_date IS NULL),
    ('model_id', 'error', model_id IS NULL),
    ('provider', 'error', model_id IS NULL),
    ('model_name', 'warn', coalesce(json_type(doc, '$.name') IN ('NULL', 'OBJECT', 'ARRAY'), true)),
    ('context_length', 'warn', context IS NULL)
) tests (column_name, severity, fails)
WHERE fails
