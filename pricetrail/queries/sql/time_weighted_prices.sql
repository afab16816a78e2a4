-- Monthly mean prices weighted by time in force.
-- uses: version_pairs
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(valid_from)), max(valid_from), INTERVAL 1 MONTH
    )) AS begins
    FROM pricing_history
), shares AS (
    SELECT *,
        epoch_us(least(valid_to, later.valid_from, begins + INTERVAL 1 MONTH))
            - epoch_us(greatest(valid_from, begins)) AS micros
    FROM version_pairs JOIN months ON valid_from < begins + INTERVAL 1 MONTH
    WHERE input_price_per_1m_tokens >= 0 AND output_price_per_1m_tokens >= 0
)
SELECT model_id, begins::DATE AS month_start, sum(micros) / 3600e6 AS priced_hours,
    sum(input_price_per_1m_tokens::DOUBLE * micros) / sum(micros) AS avg_input_price,
    sum(output_price_per_1m_tokens::DOUBLE * micros) / sum(micros) AS avg_output_price,
    count(*) AS version_count
FROM shares
WHERE micros > 0
GROUP BY ALL
