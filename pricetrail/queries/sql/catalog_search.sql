-- Every filter tried on every listed model.
-- uses: listed_models
SELECT filter_id, model_id, provider, model_name, pricing_class, context_tier, context_length,
    input_price_per_1m_tokens, output_price_per_1m_tokens
FROM dashboard_filters
JOIN listed_models
    ON (coalesce(list_count(providers), 0) = 0 OR list_contains(providers, provider))
    AND (coalesce(list_count(pricing_classes), 0) = 0
        OR list_contains(pricing_classes, pricing_class))
    AND (coalesce(list_count(context_tiers), 0) = 0 OR list_contains(context_tiers, context_tier))
    AND (contains(lower(model_id), lower(trim(coalesce(search_text, ''), ' ')))
        OR contains(lower(model_name), lower(trim(search_text, ' '))))
