-- The three panels under each filter.
-- uses: catalog_search
SELECT filter_id, panel, label, count(*) AS model_count,
    model_count / sum(model_count) OVER (PARTITION BY filter_id, panel) AS share
FROM (
    SELECT filter_id, unnest(['pricing_mix', 'provider_share', 'context_tiers']) AS panel,
        unnest([pricing_class, provider, context_tier]) AS label
    FROM catalog_search
)
GROUP BY filter_id, panel, label
