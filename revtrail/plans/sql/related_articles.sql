WITH latest AS (
    SELECT DISTINCT ON (revision_id) * FROM revisions ORDER BY revision_id, ingested_at DESC
), e AS (
    SELECT DISTINCT article_id, lower(trim(contributor, E' \t\n\r 　 ')) AS contributor
    FROM latest WHERE article_id IS NOT NULL AND ts > '2024-03-01' AND ts < '2024-04-01'
), named AS (SELECT * FROM e WHERE contributor <> '' AND contributor <> 'tidyrobot-7'
), shared AS (
    SELECT a.article_id, b.article_id AS related, count(*) AS n
    FROM named a JOIN named b ON a.contributor = b.contributor AND a.article_id <> b.article_id
    GROUP BY ALL
)
SELECT article_id, row_number() OVER (PARTITION BY article_id ORDER BY n DESC, related) AS rank, related, n
FROM shared QUALIFY rank <= 10
