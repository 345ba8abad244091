-- Revisions per article in a range of years.
WITH latest AS (SELECT DISTINCT ON (revision_id) * FROM revisions ORDER BY revision_id, ingested_at DESC),
h AS (SELECT * FROM latest WHERE article_id IS NOT NULL AND ts IS NOT NULL)
SELECT article_id, count(*) FROM h WHERE ts > TIMESTAMP '2021-06-10 12:00:00' AND ts < TIMESTAMP '2024-05-20 06:00:00' GROUP BY article_id
