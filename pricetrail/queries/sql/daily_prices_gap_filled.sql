-- The daily prices on every calendar day.
-- uses: calendar_days, loaded_days, daily_prices
SELECT calendar_day AS price_date, model_id, day AS source_date, provider,
    input_price_per_1m_tokens, output_price_per_1m_tokens, blended_price_per_1m_tokens,
    calendar_day > day AS is_filled
FROM calendar_days
ASOF JOIN loaded_days ON calendar_day >= day
JOIN daily_prices ON snapshot_date = day
