-- Hours with five revisions or more and five times the article's mean over its edited hours.
WITH h AS (
    SELECT revision_id, article_id, ts
    FROM (SELECT revision_id, article_id, ts,
                 row_number() OVER (PARTITION BY revision_id ORDER BY ingested_at DESC) AS rn
          FROM revisions)
    WHERE rn = 1 AND article_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT article_id, date_trunc('hour', ts) AS hour, count(*) AS revisions FROM h GROUP BY 1, 2),
m AS (SELECT *, sum(revisions) OVER (PARTITION BY article_id)::BIGINT AS total,
             count(*) OVER (PARTITION BY article_id) AS hours FROM c)
SELECT article_id, hour, revisions, total::DOUBLE / hours AS usual
FROM m WHERE revisions >= 5 AND revisions * hours >= 5 * total
