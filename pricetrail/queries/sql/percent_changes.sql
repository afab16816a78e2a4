-- Adds both percent changes to a table named compared, in whole numbers to stay exact.
WITH millionths AS (
    SELECT *,
        (old_input_price::DECIMAL(30, 6) * 1000000)::HUGEINT AS input_base,
        (old_output_price::DECIMAL(30, 6) * 1000000)::HUGEINT AS output_base,
        (new_input_price::DECIMAL(30, 6) * 1000000)::HUGEINT - input_base AS input_step,
        (new_output_price::DECIMAL(30, 6) * 1000000)::HUGEINT - output_base AS output_step
    FROM compared
)
SELECT *,
    (sign(input_step * input_base) * 0.01 * (
        (abs(input_step) * 10000000000 // nullif(abs(input_base), 0) + 500005) // 1000000
    )::DECIMAL(27, 0))::DECIMAL(27, 2) AS input_price_change_pct,
    (sign(output_step * output_base) * 0.01 * (
        (abs(output_step) * 10000000000 // nullif(abs(output_base), 0) + 500005) // 1000000
    )::DECIMAL(27, 0))::DECIMAL(27, 2) AS output_price_change_pct
FROM millionths
