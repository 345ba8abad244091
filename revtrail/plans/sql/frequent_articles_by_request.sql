-- Per valid frequent_articles request, the articles with at least n revisions inside its range.
WITH h AS (
    SELECT revision_id, article_id, ts
    FROM (SELECT revision_id, article_id, ts,
                 row_number() OVER (PARTITION BY revision_id ORDER BY ingested_at DESC) AS rn
          FROM revisions)
    WHERE rn = 1 AND article_id IS NOT NULL AND ts IS NOT NULL),
parsed AS (
    SELECT request_id, query,
           CASE WHEN regexp_full_match(start_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN try_strptime(start_text, '%Y-%m-%dT%H:%M:%SZ') END AS s,
           CASE WHEN regexp_full_match(end_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN try_strptime(end_text, '%Y-%m-%dT%H:%M:%SZ') END AS e,
           CASE WHEN regexp_full_match(instant_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN try_strptime(instant_text, '%Y-%m-%dT%H:%M:%SZ') END AS i,
           CASE WHEN regexp_full_match(n_text, '-?[0-9]+') THEN TRY_CAST(n_text AS BIGINT) END AS k,
           query IN ('revisions_in_range', 'revision_lists', 'revision_counts', 'frequent_articles', 'top_articles') AS needs_range,
           query = 'snapshot_as_of' AS needs_instant,
           query IN ('frequent_articles', 'top_articles', 'preview') AS needs_n
    FROM range_requests),
checked AS (
    SELECT *, CASE
        WHEN query IS NULL OR query NOT IN ('revisions_in_range', 'revision_lists', 'revision_counts',
                           'frequent_articles', 'top_articles', 'snapshot_as_of', 'preview') THEN 'unknown_query'
        WHEN needs_range AND s IS NULL THEN 'bad_start'
        WHEN needs_range AND e IS NULL THEN 'bad_end'
        WHEN needs_instant AND i IS NULL THEN 'bad_instant'
        WHEN needs_n AND (k IS NULL OR (query = 'preview' AND k < 0)) THEN 'bad_n'
    END AS reason
    FROM parsed),
ok AS (SELECT request_id, query, s AS start_ts, e AS end_ts, i AS instant_ts, k AS n FROM checked WHERE reason IS NULL)
SELECT r.request_id, h.article_id, count(*) AS revision_count
FROM ok r JOIN h ON h.ts > r.start_ts AND h.ts < r.end_ts
WHERE r.query = 'frequent_articles'
GROUP BY r.request_id, h.article_id, r.n
HAVING count(*) >= r.n
