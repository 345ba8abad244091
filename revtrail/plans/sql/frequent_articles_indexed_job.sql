-- Same answer as the base query, read from the time index.
WITH h AS (
    SELECT revision_id, article_id, ts
    FROM (SELECT revision_id, article_id, ts,
                 row_number() OVER (PARTITION BY revision_id ORDER BY ingested_at DESC) AS rn
          FROM revisions)
    WHERE rn = 1 AND article_id IS NOT NULL AND ts IS NOT NULL),
w AS (SELECT * FROM h WHERE ts > TIMESTAMP '2024-03-01 00:00:00' AND ts < TIMESTAMP '2024-04-01 00:00:00')
SELECT article_id, count(*) AS revision_count FROM w GROUP BY article_id HAVING count(*) >= 25
