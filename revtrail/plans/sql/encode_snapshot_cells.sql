-- The snapshot at 2024-07-01 as q5:revidts cells: 8-byte article key, revision id and epoch ms.
WITH h AS (
    SELECT revision_id, article_id, ts
    FROM (SELECT revision_id, article_id, ts,
                 row_number() OVER (PARTITION BY revision_id ORDER BY ingested_at DESC) AS rn
          FROM revisions)
    WHERE rn = 1 AND article_id IS NOT NULL AND ts IS NOT NULL)
, s AS (SELECT article_id, revision_id, ts FROM h WHERE ts < TIMESTAMP '2024-07-01 00:00:00'
        QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY ts DESC, revision_id DESC) = 1)
SELECT unhex(lpad(hex(article_id), 16, '0')) AS row_key, 'q5' AS family, 'revidts' AS qualifier,
       CAST(1735689600000 AS BIGINT) AS cell_ts,
       unhex(lpad(hex(revision_id), 16, '0') || lpad(hex(epoch_ms(date_trunc('millisecond', ts))), 16, '0')) AS value
FROM s
