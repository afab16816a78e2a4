-- The listed models per provider.
-- uses: listed_models
SELECT provider, count(*) AS model_count, count(*) / sum(count(*)) OVER () AS share
FROM listed_models
GROUP BY provider
