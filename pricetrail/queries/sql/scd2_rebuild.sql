-- The history of all loaded days.
-- uses: staged_models, loaded_days
WITH states AS (
    SELECT *, (input_price_per_1m_tokens, output_price_per_1m_tokens,
        context_length, max_completion_tokens, is_variable_pricing)::VARCHAR AS state
    FROM staged_models JOIN loaded_days ON day = snapshot_date
), first_rows AS (
    FROM states a
    ANTI JOIN states b ON (a.model_id, a.state) = (b.model_id, b.state) AND b.day = a.day_before
), last_rows AS (
    FROM states a
    ANTI JOIN states b ON (a.model_id, a.state) = (b.model_id, b.state) AND b.day = a.day_after
)
SELECT model_id, provider, model_name, snapshot_date, context_length, max_completion_tokens,
    input_price_per_1m_tokens, output_price_per_1m_tokens, is_variable_pricing, is_free,
    day::TIMESTAMP AS valid_from, ends_on::TIMESTAMP AS valid_to
FROM first_rows
ASOF JOIN (SELECT model_id AS id, day AS last_day, day_after AS ends_on FROM last_rows)
    ON model_id = id AND day <= last_day
