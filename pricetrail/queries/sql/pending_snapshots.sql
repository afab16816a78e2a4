-- The load batches, unchecked, in place of a raw table.
SELECT * FROM pending_rows
