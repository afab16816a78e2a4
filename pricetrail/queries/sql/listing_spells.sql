-- The unbroken runs of loaded days of each model.
-- uses: loaded_days
WITH marked AS (
    SELECT model_id, day, day_after,
        (lag(day) OVER (PARTITION BY model_id ORDER BY day) = day_before) IS NOT TRUE AS begins
    FROM model_snapshots JOIN loaded_days ON day = snapshot_date
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY model_id ORDER BY day) AS spell_number
    FROM marked
), spells AS (
    SELECT model_id, spell_number, min(day) AS first_date, max(day) AS last_date,
        count(*) AS loaded_days, last(day_after ORDER BY day) AS removed_on
    FROM numbered
    GROUP BY ALL
)
SELECT *,
    (first_date - lag(removed_on) OVER (PARTITION BY model_id ORDER BY first_date))::INT
        AS days_away
FROM spells
