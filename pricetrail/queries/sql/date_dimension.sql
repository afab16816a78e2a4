-- The calendar of both tables.
-- uses: loaded_days
WITH days AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
        AS d
    FROM (SELECT snapshot_date FROM model_snapshots UNION SELECT snapshot_date FROM pricing_history)
)
SELECT d AS calendar_date, year(d)::INT AS calendar_year, quarter(d)::INT AS calendar_quarter,
    month(d)::INT AS calendar_month, week(d)::INT AS iso_week,
    date_trunc('week', d)::DATE AS week_start, isodow(d)::INT AS day_of_week,
    d IN (SELECT day FROM loaded_days) AS is_loaded,
    (SELECT max(day) FROM loaded_days WHERE day <= d) AS latest_loaded_date
FROM days
