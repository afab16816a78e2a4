-- The labels and modalities that are not known.
-- uses: staged_models, price_changes
SELECT 'change_type' AS column_name, change_type AS bad_value, count(*) AS row_count
FROM price_changes
WHERE change_type NOT IN (
    'price_cut', 'price_increase', 'mixed_price_change', 'pricing_type_change', 'limits_change'
)
GROUP BY ALL
UNION ALL
SELECT *, count(*)
FROM (
    SELECT 'input_modalities', unnest(list_distinct(input_modalities)) AS value FROM staged_models
    UNION ALL
    SELECT 'output_modalities', unnest(list_distinct(output_modalities)) FROM staged_models
)
WHERE value NOT IN ('text', 'image', 'audio', 'video', 'file')
GROUP BY ALL
