WITH old AS (
    SELECT DISTINCT ON (revision_id) revision_id, article_id, ts, ts::DATE AS day FROM revisions
    WHERE ingested_at < '2024-01-01' ORDER BY revision_id, ingested_at DESC
), new AS (
    SELECT DISTINCT ON (revision_id) revision_id, article_id, ts, ts::DATE AS day FROM revisions
    ORDER BY revision_id, ingested_at DESC
), o AS (SELECT * FROM old WHERE article_id IS NOT NULL AND ts IS NOT NULL
), n AS (SELECT * FROM new WHERE article_id IS NOT NULL AND ts IS NOT NULL
), days AS (
    SELECT o.day, 1 AS before, 0 AS after, 0 AS arrived, (n.day IS NULL)::INT AS departed, 0 AS moved_in,
        coalesce(n.day <> o.day, false)::INT AS moved_out,
        coalesce(n.day = o.day AND (n.ts <> o.ts OR n.article_id <> o.article_id), false)::INT AS corrected
    FROM o LEFT JOIN n USING (revision_id)
    UNION ALL
    SELECT n.day, 0, 1, (o.day IS NULL)::INT, 0, coalesce(n.day <> o.day, false)::INT, 0, 0
    FROM n LEFT JOIN o USING (revision_id)
)
SELECT day, sum(before), sum(after), sum(arrived), sum(departed), sum(moved_in), sum(moved_out), sum(corrected)
FROM days GROUP BY day HAVING sum(arrived + departed + moved_in + moved_out + corrected) > 0
