-- Each version with its neighbours and the kind of change from the one before.
WITH ordered AS (
    SELECT *, count(*) OVER in_time AS number, lag(h) OVER in_time AS earlier,
        lead(h) OVER in_time AS later
    FROM pricing_history h
    WINDOW in_time AS (PARTITION BY model_id ORDER BY valid_from)
)
SELECT *,
    [sign(input_price_per_1m_tokens - earlier.input_price_per_1m_tokens),
        sign(output_price_per_1m_tokens - earlier.output_price_per_1m_tokens)] AS signs,
    CASE list_contains(signs, -1)::INT + 2 * list_contains(signs, 1)::INT
        WHEN 1 THEN 'price_cut'
        WHEN 2 THEN 'price_increase'
        WHEN 3 THEN 'mixed_price_change'
        ELSE if(is_variable_pricing = earlier.is_variable_pricing, 'limits_change',
            'pricing_type_change')
    END AS label
FROM ordered
