-- Monthly counts from the deliveries until the 2nd of the next month, beside those from all deliveries.
WITH months AS (SELECT DISTINCT date_trunc('month', ts)::DATE AS month FROM revisions WHERE ts IS NOT NULL),
reported AS (
    SELECT month, v.a AS article_id, count(*) AS n FROM (
        SELECT month, revision_id, arg_max({'a': article_id, 't': ts}, ingested_at) AS v
        FROM months JOIN revisions ON ingested_at < month + INTERVAL 1 MONTH + INTERVAL 1 DAY GROUP BY ALL
    ) WHERE v.a IS NOT NULL AND date_trunc('month', v.t) = month
    GROUP BY ALL
), latest AS (SELECT DISTINCT ON (revision_id) * FROM revisions ORDER BY revision_id, ingested_at DESC),
h AS (SELECT * FROM latest WHERE article_id IS NOT NULL AND ts IS NOT NULL)
SELECT * FROM (
    SELECT coalesce(r.month, c.month) AS month, coalesce(r.article_id, c.article_id), coalesce(r.n, 0) AS was, coalesce(c.n, 0) AS now
    FROM reported r FULL JOIN (SELECT date_trunc('month', ts)::DATE AS month, article_id, count(*) AS n FROM h GROUP BY ALL) c
    ON r.month = c.month AND r.article_id = c.article_id
) WHERE was <> now
