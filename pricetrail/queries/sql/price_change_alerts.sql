-- The moves of more than 50 percent.
-- uses: side_changes
SELECT price_change_id, side, model_id, provider, changed_on, old_price, new_price, change_pct,
    is_current_version
FROM side_changes
WHERE change_pct NOT BETWEEN -50 AND 50
