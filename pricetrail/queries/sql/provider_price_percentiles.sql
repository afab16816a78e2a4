-- Exact percentiles from each group's sorted prices.
-- uses: labelled_models
SELECT provider, snapshot_date, n AS paid_model_count, prices[(n + 9) // 10] AS p10_price,
    prices[(n + 1) // 2] AS median_price, prices[(9 * n + 9) // 10] AS p90_price
FROM (
    SELECT provider, snapshot_date, count(paid_price) AS n,
        list(paid_price ORDER BY paid_price NULLS LAST) AS prices
    FROM labelled_models
    GROUP BY ALL
)
