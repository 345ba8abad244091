-- Each article's current revision at an instant within a month.
WITH latest AS (SELECT DISTINCT ON (revision_id) * FROM revisions ORDER BY revision_id, ingested_at DESC),
h AS (SELECT * FROM latest WHERE article_id IS NOT NULL AND ts IS NOT NULL)
SELECT DISTINCT ON (article_id) article_id, revision_id, ts FROM h WHERE ts < TIMESTAMP '2024-05-20 06:00:00'
ORDER BY article_id, ts DESC, revision_id DESC
