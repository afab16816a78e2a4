-- Each candidate compared with every other.
-- uses: listed_models
WITH candidates AS (
    FROM listed_models WHERE paid_price > 0 AND modality IS NOT NULL AND context_length IS NOT NULL
)
SELECT a.model_id, a.modality, a.context_length, a.paid_price AS blended_price,
    count(b.model_id) AS alternative_count,
    first(b.model_id ORDER BY b.paid_price, b.model_id) AS alternative_model_id,
    min(b.paid_price) AS alternative_price
FROM candidates a
LEFT JOIN candidates b ON b.modality = a.modality
    AND b.context_length >= a.context_length AND b.paid_price < a.paid_price
GROUP BY ALL
