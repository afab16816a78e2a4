-- Daily prices by latest modality and active flag.
-- uses: labelled_models, model_dimension
SELECT snapshot_date, coalesce(m.modality, 'unknown') AS modality, is_active,
    count(*) AS model_count, count(*) FILTER (f.is_free) AS free_model_count,
    count(paid_price) AS paid_model_count, min(paid_price) AS min_paid_blended_price,
    (((sum(paid_price) * 2000000)::HUGEINT // count(paid_price) + 1) // 2 * 0.000001)
        ::DECIMAL(18, 6) AS avg_paid_blended_price
FROM labelled_models f JOIN model_dimension m USING (model_id)
GROUP BY ALL
