-- Counts for Feb-Mar 2024 merged over counts for Jan-Feb 2024, keyed by article.
WITH h AS (
    SELECT revision_id, article_id, ts
    FROM (SELECT revision_id, article_id, ts,
                 row_number() OVER (PARTITION BY revision_id ORDER BY ingested_at DESC) AS rn
          FROM revisions)
    WHERE rn = 1 AND article_id IS NOT NULL AND ts IS NOT NULL),
old AS (SELECT article_id, count(*) AS revision_count FROM h
        WHERE ts > TIMESTAMP '2024-01-01 00:00:00' AND ts < TIMESTAMP '2024-03-01 00:00:00' GROUP BY article_id),
new AS (SELECT article_id, count(*) AS revision_count FROM h
        WHERE ts > TIMESTAMP '2024-02-01 00:00:00' AND ts < TIMESTAMP '2024-04-01 00:00:00' GROUP BY article_id)
SELECT article_id, revision_count FROM new
UNION ALL
SELECT article_id, revision_count FROM old WHERE article_id NOT IN (SELECT article_id FROM new)
