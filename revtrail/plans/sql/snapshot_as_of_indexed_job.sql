-- Same answer as the base query, read from the time index.
WITH h AS (
    SELECT revision_id, article_id, ts
    FROM (SELECT revision_id, article_id, ts,
                 row_number() OVER (PARTITION BY revision_id ORDER BY ingested_at DESC) AS rn
          FROM revisions)
    WHERE rn = 1 AND article_id IS NOT NULL AND ts IS NOT NULL)
SELECT article_id, revision_id, ts FROM h WHERE ts < TIMESTAMP '2024-07-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY ts DESC, revision_id DESC) = 1
