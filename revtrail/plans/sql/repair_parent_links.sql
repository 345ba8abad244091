WITH latest AS (
    SELECT DISTINCT ON (revision_id) * FROM revisions ORDER BY revision_id, ingested_at DESC
), h AS (
    SELECT *, lag(revision_id) OVER (PARTITION BY article_id ORDER BY ts, revision_id) AS previous
    FROM latest WHERE article_id IS NOT NULL AND ts IS NOT NULL
)
SELECT h.revision_id, h.article_id, h.parent_id, h.previous,
    CASE WHEN h.parent_id IS NOT DISTINCT FROM h.previous THEN 'correct'
         WHEN h.parent_id IS NULL THEN 'missing'
         WHEN p.revision_id IS NULL THEN 'unknown'
         WHEN p.article_id <> h.article_id THEN 'other_article'
         ELSE 'wrong_revision' END
FROM h LEFT JOIN h p ON p.revision_id = h.parent_id
