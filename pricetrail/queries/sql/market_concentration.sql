-- How unevenly each day's models are spread over providers.
-- uses: staged_models
WITH shares AS (
    SELECT snapshot_date, provider,
        count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS share
    FROM staged_models
    GROUP BY snapshot_date, provider
)
SELECT snapshot_date, count(*) AS providers,
    first(provider ORDER BY share DESC, provider) AS leading_provider,
    max(share) AS leading_share,
    sum(share * share) AS herfindahl_index
FROM shares
GROUP BY snapshot_date
