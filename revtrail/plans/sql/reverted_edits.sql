-- Every revision beside the first later one that returned its article to a text from before it.
WITH c AS (
    SELECT DISTINCT ON (revision_id) revision_id, article_id, ts,
        nullif(lower(trim(contributor, E' \t\n\r　  ')), '') AS who,
        nullif(lower(sha1), 'da39a3ee5e6b4b0d3255bfef95601890afd80709') AS sha1
    FROM revision_contents
), o AS (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ts, revision_id) AS n FROM c),
r AS (
    SELECT article_id, n, revision_id AS undone_by, ts AS undone_at, who AS by_who,
        lag(n) OVER w AS since, lag(revision_id) OVER w AS restored
    FROM o WHERE sha1 IS NOT NULL WINDOW w AS (PARTITION BY article_id, sha1 ORDER BY n)
), u AS (
    SELECT DISTINCT ON (o.revision_id) o.article_id, o.revision_id, o.ts, o.who, r.undone_by, r.undone_at, r.by_who, r.restored
    FROM o JOIN r ON r.article_id = o.article_id AND o.n > r.since AND o.n < r.n
    ORDER BY o.revision_id, r.n
)
SELECT article_id, revision_id, ts, undone_by, undone_at, restored FROM u
