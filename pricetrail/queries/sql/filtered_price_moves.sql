-- The 100 newest cuts and increases under each filter.
-- uses: price_changes, last_known_models
SELECT filter_id,
    row_number() OVER (PARTITION BY filter_id ORDER BY changed_on DESC, price_change_id)
        AS position,
    price_change_id, model_id, c.provider, c.model_name, changed_on, change_type,
    old_input_price, new_input_price, input_price_change_pct,
    old_output_price, new_output_price, output_price_change_pct
FROM price_changes c
JOIN last_known_models m USING (model_id)
JOIN dashboard_filters
    ON (coalesce(list_count(providers), 0) = 0 OR list_contains(providers, m.provider))
    AND (coalesce(list_count(pricing_classes), 0) = 0
        OR list_contains(pricing_classes, pricing_class))
    AND (coalesce(list_count(context_tiers), 0) = 0 OR list_contains(context_tiers, context_tier))
    AND (contains(lower(model_id), lower(trim(coalesce(search_text, ''), ' ')))
        OR contains(lower(m.model_name), lower(trim(search_text, ' '))))
WHERE change_type IN ('price_cut', 'price_increase')
QUALIFY position <= 100
