-- Events per provider and week.
-- uses: version_pairs
WITH events (provider, instant, kind) AS (
    SELECT provider, valid_from, 'launch' FROM version_pairs WHERE number = 1
    UNION ALL
    SELECT provider, valid_from, 'relisting' FROM version_pairs WHERE earlier.valid_to < valid_from
    UNION ALL
    SELECT provider, valid_from, label FROM version_pairs
    WHERE label IN ('price_cut', 'price_increase')
    UNION ALL
    SELECT provider, valid_to, 'removal' FROM version_pairs
    WHERE valid_to < coalesce(later.valid_from, 'infinity')
)
SELECT provider, date_trunc('week', instant)::DATE AS week_start,
    count(*) FILTER (kind = 'launch') AS launches,
    count(*) FILTER (kind = 'removal') AS removals,
    count(*) FILTER (kind = 'relisting') AS relistings,
    count(*) FILTER (kind = 'price_cut') AS price_cuts,
    count(*) FILTER (kind = 'price_increase') AS price_increases
FROM events
GROUP BY ALL
