-- Per-article counts of March 2024 as q4:modify_int cells with a 4-byte count.
WITH h AS (
    SELECT revision_id, article_id, ts
    FROM (SELECT revision_id, article_id, ts,
                 row_number() OVER (PARTITION BY revision_id ORDER BY ingested_at DESC) AS rn
          FROM revisions)
    WHERE rn = 1 AND article_id IS NOT NULL AND ts IS NOT NULL)
, w AS (SELECT * FROM h WHERE ts > TIMESTAMP '2024-03-01 00:00:00' AND ts < TIMESTAMP '2024-04-01 00:00:00')
SELECT unhex(lpad(hex(article_id), 16, '0')) AS row_key, 'q4' AS family, 'modify_int' AS qualifier,
       CAST(1735689600000 AS BIGINT) AS cell_ts,
       unhex(lpad(hex(CAST(count(*) AS INTEGER)), 8, '0')) AS value
FROM w GROUP BY article_id
