-- The cuts that the next version undid.
-- uses: version_pairs
SELECT model_id, valid_from AS cut_at, later.valid_from AS restored_at,
    (restored_at::DATE - cut_at::DATE)::INT AS days_lasted,
    earlier.input_price_per_1m_tokens AS regular_input_price,
    input_price_per_1m_tokens AS cut_input_price,
    earlier.output_price_per_1m_tokens AS regular_output_price,
    output_price_per_1m_tokens AS cut_output_price
FROM version_pairs
WHERE label = 'price_cut' AND later IS NOT NULL
    AND later.input_price_per_1m_tokens IS NOT DISTINCT FROM regular_input_price
    AND later.output_price_per_1m_tokens IS NOT DISTINCT FROM regular_output_price
