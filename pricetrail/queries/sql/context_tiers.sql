-- The listed models per context tier.
-- uses: listed_models
SELECT context_tier, count(*) AS model_count FROM listed_models GROUP BY ALL
