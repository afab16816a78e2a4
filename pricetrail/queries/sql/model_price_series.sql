-- The daily prices and lineage of the most asked-for model.
-- uses: daily_prices
SELECT model_id, snapshot_date, provider, context_length, max_completion_tokens,
    input_price_per_1m_tokens, output_price_per_1m_tokens, blended_price_per_1m_tokens,
    is_variable_pricing, is_free, source_file, loaded_at
FROM daily_prices JOIN model_snapshots USING (model_id, snapshot_date)
WHERE model_id = (
    SELECT model_id FROM price_lookups SEMI JOIN model_snapshots USING (model_id)
    GROUP BY model_id ORDER BY count(DISTINCT lookup_id) DESC, model_id LIMIT 1
)
