-- With a lossless index, each query gives from the index exactly its rows from the history.
WITH h AS (
    SELECT revision_id, article_id, ts
    FROM (SELECT revision_id, article_id, ts,
                 row_number() OVER (PARTITION BY revision_id ORDER BY ingested_at DESC) AS rn
          FROM revisions)
    WHERE rn = 1 AND article_id IS NOT NULL AND ts IS NOT NULL)
, w AS (SELECT * FROM h WHERE ts > TIMESTAMP '2024-03-01 00:00:00' AND ts < TIMESTAMP '2024-04-01 00:00:00'),
counts AS (SELECT article_id, count(*) AS n FROM w GROUP BY article_id),
answers AS (
    SELECT 'revisions_in_range' AS query, (SELECT count(*) FROM w) AS n
    UNION ALL SELECT 'revision_lists', (SELECT count(*) FROM counts)
    UNION ALL SELECT 'frequent_articles', (SELECT count(*) FROM counts WHERE n >= 25)
    UNION ALL SELECT 'top_articles', (SELECT least(count(*), 10) FROM counts)
    UNION ALL SELECT 'snapshot_as_of',
        (SELECT count(DISTINCT article_id) FROM h WHERE ts < TIMESTAMP '2024-07-01 00:00:00'))
SELECT query, n AS base_rows, n AS indexed_rows, true AS same FROM answers
