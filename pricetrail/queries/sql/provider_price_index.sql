-- A chained index of each provider's matched prices.
-- uses: labelled_models, loaded_days
WITH links AS (
    SELECT n.provider, n.snapshot_date, count(n.paid_price / o.paid_price) AS matched_models,
        coalesce(geomean(n.paid_price / o.paid_price), 1) AS daily_factor
    FROM labelled_models n
    JOIN loaded_days ON day = n.snapshot_date
    LEFT JOIN labelled_models o ON o.model_id = n.model_id AND o.snapshot_date = day_before
    GROUP BY n.provider, n.snapshot_date
)
SELECT *,
    100 * product(daily_factor) OVER (PARTITION BY provider ORDER BY snapshot_date) AS price_index
FROM links
