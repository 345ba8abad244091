-- Articles whose current revision differs between 2024-01-01 and 2024-07-01.
WITH h AS (
    SELECT revision_id, article_id, ts
    FROM (SELECT revision_id, article_id, ts,
                 row_number() OVER (PARTITION BY revision_id ORDER BY ingested_at DESC) AS rn
          FROM revisions)
    WHERE rn = 1 AND article_id IS NOT NULL AND ts IS NOT NULL)
, a AS (SELECT article_id, revision_id, ts FROM h WHERE ts < TIMESTAMP '2024-01-01 00:00:00'
        QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY ts DESC, revision_id DESC) = 1),
b AS (SELECT article_id, revision_id, ts FROM h WHERE ts < TIMESTAMP '2024-07-01 00:00:00'
        QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY ts DESC, revision_id DESC) = 1)
SELECT b.article_id, a.revision_id AS revision_id_a, a.ts AS ts_a, b.revision_id AS revision_id_b, b.ts AS ts_b
FROM b LEFT JOIN a USING (article_id)
WHERE a.revision_id IS DISTINCT FROM b.revision_id
