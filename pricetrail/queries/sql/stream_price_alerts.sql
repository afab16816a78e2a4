-- Moves of more than half between a model's consecutive rows.
-- uses: staged_models
WITH prices AS (
    SELECT *, 'input' AS side, input_price_per_1m_tokens AS price FROM staged_models
    UNION ALL
    SELECT *, 'output', output_price_per_1m_tokens FROM staged_models
)
SELECT model_id, snapshot_date, side, lag(snapshot_date) OVER series AS previous_date, provider,
    lag(price) OVER series AS old_price, price AS new_price
FROM prices
WINDOW series AS (PARTITION BY model_id, side ORDER BY snapshot_date)
QUALIFY old_price > 0 AND abs(new_price - old_price)::DECIMAL(30, 6) * 2 > old_price
