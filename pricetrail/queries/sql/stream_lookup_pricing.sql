-- Hourly totals of the distinct lookups.
-- uses: answered_lookups
SELECT date_trunc('hour', asked_at) AS hour_start, count(*) AS lookups,
    count(*) FILTER (status = 'listed') AS listed_lookups, count(cost) AS priced_lookups,
    round(coalesce(sum(cost), 0) * 0.000001, 2) AS total_cost
FROM answered_lookups
GROUP BY ALL
