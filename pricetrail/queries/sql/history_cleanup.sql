-- The history without overlaps, empty or needless versions and negative prices.
-- uses: versions_in_force
WITH priced AS (
    SELECT * REPLACE (
        if(input_price_per_1m_tokens < 0, NULL, input_price_per_1m_tokens)
            AS input_price_per_1m_tokens,
        if(output_price_per_1m_tokens < 0, NULL, output_price_per_1m_tokens)
            AS output_price_per_1m_tokens,
        (is_variable_pricing OR input_price_per_1m_tokens < 0 OR output_price_per_1m_tokens < 0)
            IS TRUE AS is_variable_pricing
    )
    FROM versions_in_force
), described AS (
    SELECT *, (input_price_per_1m_tokens, output_price_per_1m_tokens, context_length,
        max_completion_tokens, is_variable_pricing)::VARCHAR AS tracked
    FROM priced
), marked AS (
    SELECT *, (lag(valid_to) OVER w = valid_from AND lag(tracked) OVER w = tracked) IS NOT TRUE
        AS opens
    FROM described
    WINDOW w AS (PARTITION BY model_id ORDER BY valid_from)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY model_id ORDER BY valid_from) AS version
    FROM marked
)
SELECT * EXCLUDE (tracked, opens, version) REPLACE (
    first_value(valid_to) OVER (PARTITION BY model_id, version ORDER BY valid_from DESC) AS valid_to
)
FROM numbered
QUALIFY opens
