-- Legacy index keys that give no entry, with the first reason that applies.
WITH newest AS (
    SELECT row_key,
           max(CASE WHEN family = 'q1' AND qualifier = 'in_artid' THEN {'t': cell_ts, 'v': value} END).v AS art,
           max(CASE WHEN family = 'q1' AND qualifier = 'in_revid' THEN {'t': cell_ts, 'v': value} END).v AS rev
    FROM index_cells GROUP BY row_key)
SELECT row_key, reason FROM (
    SELECT row_key,
           CASE WHEN octet_length(row_key) <> 8 THEN 'bad_key'
                WHEN art IS NULL THEN 'no_article'
                WHEN rev IS NULL THEN 'no_revision'
                WHEN octet_length(art) <> 8 OR octet_length(rev) <> 8 THEN 'bad_value' END AS reason
    FROM newest)
WHERE reason IS NOT NULL
