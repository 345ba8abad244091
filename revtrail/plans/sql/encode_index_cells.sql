-- Per epoch millisecond, the greatest (article, revision) as q1:in_artid and q1:in_revid cells.
WITH h AS (
    SELECT revision_id, article_id, ts
    FROM (SELECT revision_id, article_id, ts,
                 row_number() OVER (PARTITION BY revision_id ORDER BY ingested_at DESC) AS rn
          FROM revisions)
    WHERE rn = 1 AND article_id IS NOT NULL AND ts IS NOT NULL)
, m AS (SELECT epoch_ms(date_trunc('millisecond', ts)) AS ms, article_id, revision_id FROM h
        QUALIFY row_number() OVER (PARTITION BY epoch_ms(date_trunc('millisecond', ts))
                                   ORDER BY article_id DESC, revision_id DESC) = 1)
SELECT unhex(lpad(hex(ms), 16, '0')) AS row_key, 'q1' AS family, 'in_artid' AS qualifier,
       CAST(1735689600000 AS BIGINT) AS cell_ts, unhex(lpad(hex(article_id), 16, '0')) AS value FROM m
UNION ALL
SELECT unhex(lpad(hex(ms), 16, '0')), 'q1', 'in_revid', CAST(1735689600000 AS BIGINT),
       unhex(lpad(hex(revision_id), 16, '0')) FROM m
