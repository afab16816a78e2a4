-- The ten largest moves per side and direction.
-- uses: side_changes
SELECT side, if(change_pct > 0, 'rise', 'fall') AS direction,
    row_number() OVER (
        PARTITION BY side, direction ORDER BY abs(change_pct) DESC, price_change_id
    ) AS position,
    price_change_id, model_id, changed_on, old_price, new_price, change_pct
FROM side_changes
WHERE change_pct <> 0
QUALIFY position <= 10
