-- Token volumes at past and latest prices.
-- uses: answered_lookups, latest_models
WITH priced AS (
    SELECT provider, cost,
        coalesce(input_tokens, 0) AS sent, coalesce(output_tokens, 0) AS received,
        sent * input_price_per_1m_tokens::DECIMAL(38, 6)
            + received * output_price_per_1m_tokens::DECIMAL(38, 6) AS latest_cost
    FROM answered_lookups JOIN latest_models USING (model_id)
)
SELECT provider, count(*) AS lookups, sum(sent)::BIGINT AS input_tokens,
    sum(received)::BIGINT AS output_tokens,
    round(sum(cost) * 0.000001, 2) AS cost_then, round(sum(latest_cost) * 0.000001, 2) AS cost_now
FROM priced
WHERE cost IS NOT NULL AND latest_cost IS NOT NULL
GROUP BY provider
