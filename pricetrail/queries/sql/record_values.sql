-- Each raw row with the values of its record, as sent and as understood.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(raw_json) THEN raw_json END AS doc FROM model_snapshots
), sent AS (
    SELECT *,
        doc ->> '$.created' AS sent_created,
        doc ->> '$.knowledge_cutoff' AS sent_cutoff,
        doc ->> '$.context_length' AS sent_context,
        doc ->> '$.top_provider.max_completion_tokens' AS sent_completion,
        doc ->> '$.top_provider.is_moderated' AS sent_moderated,
        doc ->> '$.pricing.prompt' AS sent_input,
        doc ->> '$.pricing.completion' AS sent_output,
        '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$' AS decimal_form,
        '^[+-]?\d+$' AS integer_form
    FROM documents
)
SELECT *,
    if(sent_created ~ integer_form, try_cast(sent_created AS BIGINT), NULL) AS seconds,
    if(seconds BETWEEN -62135596800 AND 253402300799, make_timestamp(seconds * 1000000), NULL)
        AS created,
    if(sent_cutoff ~ '^\d{1,4}-\d\d?-\d\d?$', try_strptime(sent_cutoff, '%Y-%m-%d')::DATE, NULL)
        AS cutoff,
    if(sent_context ~ integer_form, try_cast(sent_context AS BIGINT), NULL) AS context,
    if(sent_completion ~ integer_form, try_cast(sent_completion AS BIGINT), NULL) AS completion,
    CASE lower(sent_moderated) WHEN 'true' THEN true WHEN 'false' THEN false END AS moderated,
    if(sent_input ~ decimal_form, try_cast(sent_input AS DECIMAL(38, 24)), NULL) AS input_quote,
    if(sent_output ~ decimal_form, try_cast(sent_output AS DECIMAL(38, 24)), NULL) AS output_quote,
    try_cast(round(input_quote, 12) * 1000000 AS DECIMAL(18, 6)) AS input_price,
    try_cast(round(output_quote, 12) * 1000000 AS DECIMAL(18, 6)) AS output_price
FROM sent
