-- The candidates that no other candidate of their day beats.
-- uses: labelled_models
WITH candidates AS (FROM labelled_models WHERE paid_price > 0 AND context_length > 0)
SELECT snapshot_date, model_id, provider, context_length, blended_price_per_1m_tokens
FROM candidates a
WHERE NOT EXISTS (
    FROM candidates b
    WHERE b.snapshot_date = a.snapshot_date
        AND b.paid_price <= a.paid_price AND b.context_length >= a.context_length
        AND (b.paid_price < a.paid_price OR b.context_length > a.context_length)
)
