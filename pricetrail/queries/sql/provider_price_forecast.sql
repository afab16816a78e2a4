-- A line through each provider's mean log prices, seven days on.
-- uses: labelled_models
WITH levels AS (
    SELECT provider, (SELECT max(snapshot_date) FROM model_snapshots) AS newest,
        snapshot_date, avg(ln(paid_price)) AS level
    FROM labelled_models
    WHERE paid_price > 0
    GROUP BY provider, snapshot_date
), lines AS (
    SELECT provider, newest, count(*) AS days_observed,
        regr_slope(level, snapshot_date - newest) AS slope,
        regr_intercept(level, snapshot_date - newest) AS intercept
    FROM levels
    GROUP BY ALL
    HAVING days_observed > 1
)
SELECT provider, newest + ahead::INT AS forecast_date, days_observed,
    exp(intercept + slope * ahead) AS forecast_price
FROM (SELECT *, unnest(range(1, 8)) AS ahead FROM lines)
