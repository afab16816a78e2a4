-- What had become of each month's paid launches at three ages.
WITH launches AS (
    SELECT model_id, valid_from AS launched_at, input_price_per_1m_tokens AS launch_price
    FROM pricing_history
    QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY valid_from) = 1
), aged AS (
    SELECT *, launched_at + to_days(age_days) AS moment
    FROM launches, (VALUES (30), (90), (180)) ages (age_days)
    WHERE launch_price > 0
        AND moment <= (SELECT max(greatest(valid_from, valid_to)) FROM pricing_history)
), found AS (
    SELECT launched_at, age_days, launch_price, coalesce(valid_to > moment, true) AS is_listed,
        if(is_listed AND input_price_per_1m_tokens >= 0, input_price_per_1m_tokens, NULL) AS price
    FROM aged ASOF JOIN pricing_history h ON h.model_id = aged.model_id AND moment >= valid_from
)
SELECT date_trunc('month', launched_at)::DATE AS launch_month, age_days,
    count(*) AS launched,
    count(*) FILTER (is_listed) AS still_listed,
    count(*) FILTER (price < launch_price) AS cheaper,
    count(*) FILTER (price > launch_price) AS dearer,
    exp(avg(ln(nullif(price, 0)) - ln(launch_price))) AS price_ratio
FROM found
GROUP BY ALL
