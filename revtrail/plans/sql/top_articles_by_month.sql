-- Per UTC month, the ten most revised articles, ties to the smaller id.
WITH h AS (
    SELECT revision_id, article_id, ts
    FROM (SELECT revision_id, article_id, ts,
                 row_number() OVER (PARTITION BY revision_id ORDER BY ingested_at DESC) AS rn
          FROM revisions)
    WHERE rn = 1 AND article_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS month, article_id, count(*) AS revision_count
      FROM h GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY revision_count DESC, article_id) AS rank FROM c)
SELECT month, rank, article_id, revision_count FROM r WHERE rank <= 10
