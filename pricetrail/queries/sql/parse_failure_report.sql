-- Absent, parsed and lost values per day and field.
-- uses: record_values
SELECT snapshot_date, field_path, count(*) FILTER (sent IS NULL) AS absent_rows,
    count(*) FILTER (is_parsed) AS parsed_rows, count(*) - absent_rows - parsed_rows AS failed_rows
FROM record_values, LATERAL (VALUES
    ('created', sent_created, created IS NOT NULL),
    ('knowledge_cutoff', sent_cutoff, cutoff IS NOT NULL),
    ('context_length', sent_context, context IS NOT NULL),
    ('top_provider.max_completion_tokens', sent_completion, completion IS NOT NULL),
    ('top_provider.is_moderated', sent_moderated, moderated IS NOT NULL),
    ('pricing.prompt', sent_input, input_price IS NOT NULL OR input_quote < 0),
    ('pricing.completion', sent_output, output_price IS NOT NULL OR output_quote < 0)
) fields (field_path, sent, is_parsed)
GROUP BY snapshot_date, field_path
