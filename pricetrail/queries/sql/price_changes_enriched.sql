-- Changes beside the model dimension.
-- uses: price_changes, model_dimension
SELECT price_change_id, c.model_id, changed_on, change_type, new_input_price,
    c.model_name AS name_then, m.model_id IS NOT NULL AS in_dimension, m.model_name AS name_now,
    modality, tokenizer, m.is_active IS TRUE AS is_active,
    input_price_per_1m_tokens AS latest_input_price
FROM price_changes c LEFT JOIN model_dimension m ON m.model_id = c.model_id
