-- Every feed row left out of the clean history, with the reason.
SELECT revision_id, ingested_at,
       CASE WHEN ingested_at < latest THEN 'superseded'
            WHEN copy > 1 THEN 'repeat'
            WHEN article_id IS NULL THEN 'null_article'
            ELSE 'null_ts' END AS reason
FROM (SELECT *, max(ingested_at) OVER (PARTITION BY revision_id) AS latest,
             row_number() OVER (PARTITION BY revision_id ORDER BY ingested_at DESC) AS copy
      FROM revisions)
WHERE ingested_at < latest OR copy > 1 OR article_id IS NULL OR ts IS NULL
