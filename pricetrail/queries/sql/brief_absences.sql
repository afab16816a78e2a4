-- Removals per day and provider, where some model was back on the next loaded day.
-- uses: staged_models
WITH numbered AS (
    SELECT model_id, provider, snapshot_date, dense_rank() OVER (ORDER BY snapshot_date) AS number
    FROM staged_models
)
SELECT days.snapshot_date, seen.provider, count(*) AS removed_models,
    count(back.model_id) AS back_next_day
FROM numbered seen
JOIN (SELECT DISTINCT snapshot_date, number FROM numbered) days ON days.number = seen.number + 1
ANTI JOIN numbered stays ON stays.model_id = seen.model_id AND stays.number = seen.number + 1
LEFT JOIN numbered back ON back.model_id = seen.model_id AND back.number = seen.number + 2
GROUP BY ALL
HAVING back_next_day > 0
