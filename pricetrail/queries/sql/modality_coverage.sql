-- The listed models per input and output modality.
-- uses: listed_models
SELECT input_modality, output_modality, count(DISTINCT model_id) AS model_count,
    count(DISTINCT model_id) FILTER (is_free) AS free_model_count,
    count(DISTINCT provider) AS provider_count,
    first(model_id ORDER BY paid_price, model_id) FILTER (paid_price > 0) AS cheapest_paid_model_id,
    min(paid_price) AS cheapest_paid_blended_price
FROM listed_models,
    unnest(input_modalities) takes (input_modality),
    unnest(output_modalities) gives (output_modality)
WHERE input_modality IS NOT NULL AND output_modality IS NOT NULL
GROUP BY ALL
