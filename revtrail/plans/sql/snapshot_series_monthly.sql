-- Each article's latest revision strictly before every month start from 2021-02-01 to 2025-01-01.
WITH h AS (
    SELECT revision_id, article_id, ts
    FROM (SELECT revision_id, article_id, ts,
                 row_number() OVER (PARTITION BY revision_id ORDER BY ingested_at DESC) AS rn
          FROM revisions)
    WHERE rn = 1 AND article_id IS NOT NULL AND ts IS NOT NULL),
i AS (SELECT unnest(generate_series(TIMESTAMP '2021-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS instant)
SELECT i.instant, h.article_id, h.revision_id, h.ts FROM i JOIN h ON h.ts < i.instant
QUALIFY row_number() OVER (PARTITION BY i.instant, h.article_id ORDER BY h.ts DESC, h.revision_id DESC) = 1
