-- Each version up to the start of the next one, if that leaves it any time.
SELECT *
FROM (
    SELECT * REPLACE (
        least(valid_to, lead(valid_from) OVER (PARTITION BY model_id ORDER BY valid_from))
            AS valid_to
    )
    FROM pricing_history
)
WHERE valid_to IS NULL OR valid_to > valid_from
