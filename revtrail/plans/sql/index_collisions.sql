-- Revisions an index keyed by time alone would lose, with the revision kept at that time.
WITH h AS (
    SELECT revision_id, article_id, ts
    FROM (SELECT revision_id, article_id, ts,
                 row_number() OVER (PARTITION BY revision_id ORDER BY ingested_at DESC) AS rn
          FROM revisions)
    WHERE rn = 1 AND article_id IS NOT NULL AND ts IS NOT NULL)
, ranked AS (
    SELECT ts, article_id, revision_id,
           row_number() OVER (PARTITION BY ts ORDER BY article_id DESC, revision_id DESC) AS rn,
           first_value(article_id) OVER (PARTITION BY ts ORDER BY article_id DESC, revision_id DESC) AS kept_article_id,
           first_value(revision_id) OVER (PARTITION BY ts ORDER BY article_id DESC, revision_id DESC) AS kept_revision_id
    FROM h)
SELECT ts, article_id, revision_id, kept_article_id, kept_revision_id FROM ranked WHERE rn > 1
