-- Typed columns for each raw row.
-- uses: record_values
SELECT
    model_id || '|' || snapshot_date AS model_snapshot_id,
    snapshot_date,
    model_id,
    regexp_extract(model_id, '^[^/]*') AS provider,
    if(json_type(doc, '$.name') IN ('OBJECT', 'ARRAY'), NULL,
        doc ->> '$.name') AS model_name,
    created AS model_created_at,
    cutoff AS knowledge_cutoff,
    context AS context_length,
    completion AS max_completion_tokens,
    if(json_type(doc, '$.architecture.modality') IN ('OBJECT', 'ARRAY'), NULL,
        doc ->> '$.architecture.modality') AS modality,
    if(json_type(doc, '$.architecture.input_modalities') = 'ARRAY',
        doc ->> '$.architecture.input_modalities[*]', NULL) AS input_modalities,
    if(json_type(doc, '$.architecture.output_modalities') = 'ARRAY',
        doc ->> '$.architecture.output_modalities[*]', NULL) AS output_modalities,
    if(json_type(doc, '$.architecture.tokenizer') IN ('OBJECT', 'ARRAY'), NULL,
        doc ->> '$.architecture.tokenizer') AS tokenizer,
    moderated AS is_moderated,
    loaded_at,
    if(input_quote < 0, NULL, input_price) AS input_price_per_1m_tokens,
    if(output_quote < 0, NULL, output_price) AS output_price_per_1m_tokens,
    (least(input_quote, output_quote) < 0) IS TRUE AS is_variable_pricing,
    (abs(input_quote) + abs(output_quote) = 0) IS TRUE AS is_free
FROM record_values
