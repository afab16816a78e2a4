-- Each day's geometric mean paid price, and the three factors by which it moved.
-- uses: labelled_models
WITH numbered AS (
    SELECT model_id, snapshot_date, ln(paid_price) AS level,
        dense_rank() OVER (ORDER BY snapshot_date) AS number
    FROM labelled_models
), everyone AS (
    SELECT number, snapshot_date, count(level) AS paid_models, avg(level) AS level
    FROM numbered
    GROUP BY ALL
), stayers AS (
    SELECT later.number, avg(earlier.level) AS old_level, avg(later.level) AS new_level
    FROM numbered earlier
    JOIN numbered later ON later.model_id = earlier.model_id AND later.number = earlier.number + 1
    WHERE earlier.level IS NOT NULL AND later.level IS NOT NULL
    GROUP BY ALL
)
SELECT snapshot_date, paid_models, exp(level) AS typical_price,
    exp(old_level - lag(level) OVER (ORDER BY number)) AS exit_factor,
    exp(new_level - old_level) AS repricing_factor,
    exp(level - new_level) AS entry_factor
FROM everyone LEFT JOIN stayers USING (number)
