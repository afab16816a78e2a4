-- The ten biggest providers.
-- uses: listed_models
SELECT row_number() OVER (ORDER BY count(*) DESC, provider) AS position, provider,
    count(*) AS model_count, count(*) FILTER (is_free) AS free_model_count
FROM listed_models
GROUP BY provider
QUALIFY position <= 10
