-- The records without an id or a pricing key.
-- uses: response_records
SELECT response_id, position, snapshot_date, shard_id, model_id, missing_id, missing_pricing
FROM response_records
WHERE missing_id OR missing_pricing
