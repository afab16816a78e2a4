-- The exact measures of each provider and day.
-- uses: labelled_models
SELECT provider, snapshot_date, count(*) AS model_count,
    count(*) FILTER (is_free) AS free_model_count,
    max(context_length) AS max_context_length,
    first(model_id ORDER BY paid_price, model_id) FILTER (paid_price > 0) AS cheapest_paid_model_id,
    min(paid_price) AS cheapest_paid_blended_price
FROM labelled_models
GROUP BY ALL
