-- One revision per distinct time: the greatest (article_id, revision_id).
WITH h AS (
    SELECT revision_id, article_id, ts
    FROM (SELECT revision_id, article_id, ts,
                 row_number() OVER (PARTITION BY revision_id ORDER BY ingested_at DESC) AS rn
          FROM revisions)
    WHERE rn = 1 AND article_id IS NOT NULL AND ts IS NOT NULL)
SELECT ts, article_id, revision_id FROM h
QUALIFY row_number() OVER (PARTITION BY ts ORDER BY article_id DESC, revision_id DESC) = 1
