-- The first ten revisions in (article_id, revision_id) order.
WITH h AS (
    SELECT revision_id, article_id, ts
    FROM (SELECT revision_id, article_id, ts,
                 row_number() OVER (PARTITION BY revision_id ORDER BY ingested_at DESC) AS rn
          FROM revisions)
    WHERE rn = 1 AND article_id IS NOT NULL AND ts IS NOT NULL)
SELECT article_id, revision_id, ts FROM h ORDER BY article_id, revision_id LIMIT 10
