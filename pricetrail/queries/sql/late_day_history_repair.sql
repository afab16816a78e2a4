-- The difference between the histories before and after the batches.
-- uses: old_history = scd2_rebuild, model_snapshots = partition_overwrite
-- uses: new_history = scd2_rebuild
SELECT model_id, valid_from,
    if(o.provider IS NULL, 'inserted', if(n.provider IS NULL, 'deleted', 'updated')) AS action,
    o.valid_to AS old_valid_to, n.valid_to AS new_valid_to,
    o.input_price_per_1m_tokens AS old_input_price, n.input_price_per_1m_tokens AS new_input_price,
    o.output_price_per_1m_tokens AS old_output_price,
    n.output_price_per_1m_tokens AS new_output_price
FROM old_history o FULL JOIN new_history n USING (model_id, valid_from)
WHERE o IS DISTINCT FROM n
