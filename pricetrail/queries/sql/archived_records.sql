-- The archived records, each with the status of its day.
-- uses: response_records, archived_responses
SELECT snapshot_date, model_id, record::VARCHAR AS raw_json,
    CASE
        WHEN snapshot_date IN (
            SELECT snapshot_date FROM api_responses
            ANTI JOIN archived_responses USING (snapshot_date, shard_id)
        ) THEN 'incomplete'
        WHEN count(*) OVER one_day > count(DISTINCT model_id) OVER one_day THEN 'duplicate_ids'
        ELSE 'loaded'
    END AS status
FROM response_records SEMI JOIN archived_responses USING (response_id)
WINDOW one_day AS (PARTITION BY snapshot_date)
