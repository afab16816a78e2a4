-- The listed models per pricing class.
-- uses: listed_models
SELECT pricing_class, count(*) AS model_count, count(*) / sum(count(*)) OVER () AS share
FROM listed_models
GROUP BY pricing_class
