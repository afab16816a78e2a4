-- The Kaplan-Meier curve of days listed.
-- uses: version_pairs
WITH lives AS (
    SELECT valid_to IS NOT NULL AS is_removed,
        greatest(0, coalesce(
            valid_to, (SELECT greatest(max(valid_from), max(valid_to)) FROM pricing_history)
        )::DATE - (min(valid_from) OVER (PARTITION BY model_id))::DATE)::INT AS days_listed
    FROM version_pairs
    QUALIFY later IS NULL
), steps AS (
    SELECT days_listed,
        (SELECT count(*) FROM lives b WHERE b.days_listed >= a.days_listed) AS at_risk,
        count(*) FILTER (is_removed) AS removed, count(*) FILTER (NOT is_removed) AS still_listed
    FROM lives a
    GROUP BY days_listed
)
SELECT *, product(1 - removed / at_risk) OVER (ORDER BY days_listed) AS survival FROM steps
