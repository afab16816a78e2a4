-- The prices before and after each change.
-- uses: version_pairs
SELECT *,
    earlier.input_price_per_1m_tokens AS old_input_price,
    input_price_per_1m_tokens AS new_input_price,
    earlier.output_price_per_1m_tokens AS old_output_price,
    output_price_per_1m_tokens AS new_output_price
FROM version_pairs
WHERE earlier IS NOT NULL
