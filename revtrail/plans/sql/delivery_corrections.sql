-- Revisions delivered more than once, and whether their time or article changed.
WITH d AS (SELECT DISTINCT revision_id, ingested_at, ts, article_id FROM revisions)
SELECT revision_id, count(*) AS deliveries, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at,
       count(DISTINCT coalesce(ts::VARCHAR, 'null')) > 1 AS ts_changed,
       count(DISTINCT coalesce(article_id::VARCHAR, 'null')) > 1 AS article_changed
FROM d GROUP BY revision_id HAVING count(*) >= 2
