-- Each model as last seen.
-- uses: labelled_models
SELECT model_id, provider, model_name, model_created_at, knowledge_cutoff, context_length,
    max_completion_tokens, modality, tokenizer, is_moderated, input_price_per_1m_tokens,
    output_price_per_1m_tokens, is_variable_pricing, is_free,
    (SELECT min(snapshot_date) FROM model_snapshots r WHERE r.model_id = m.model_id)
        AS first_seen_date,
    snapshot_date AS last_seen_date,
    is_newest AS is_active,
    (SELECT count(*) FROM pricing_history h WHERE h.model_id = m.model_id) AS price_version_count
FROM labelled_models m
WHERE NOT EXISTS (
    FROM model_snapshots r WHERE r.model_id = m.model_id AND r.snapshot_date > m.snapshot_date
)
