-- Prices ten times off their model's median.
-- uses: labelled_models
SELECT snapshot_date, model_id, provider, blended_price_per_1m_tokens,
    quantile_disc(paid_price, 0.5) OVER (PARTITION BY model_id) AS usual_price,
    if(paid_price > usual_price, 'high', 'low') AS direction
FROM labelled_models
QUALIFY paid_price >= usual_price::DECIMAL(30, 6) * 10
    OR usual_price >= paid_price::DECIMAL(30, 6) * 10
