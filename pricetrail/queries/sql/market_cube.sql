-- Daily figures for each subset of the three filters.
-- uses: labelled_models
SELECT snapshot_date, grouping(m.provider, m.pricing_class, m.context_tier)::INT AS rollup_level,
    coalesce(m.provider, '*') AS provider, coalesce(m.pricing_class, '*') AS pricing_class,
    coalesce(m.context_tier, '*') AS context_tier, count(*) AS model_count,
    count(DISTINCT m.provider) AS provider_count, min(paid_price) AS min_paid_blended_price,
    (((sum(paid_price) * 2000000)::HUGEINT // count(paid_price) + 1) // 2 * 0.000001)
        ::DECIMAL(18, 6) AS avg_paid_blended_price
FROM labelled_models m
GROUP BY snapshot_date, CUBE (m.provider, m.pricing_class, m.context_tier)
