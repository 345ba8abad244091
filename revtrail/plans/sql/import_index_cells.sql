-- Legacy index entries paired by key, newest version of each column, as a day-partitioned index.
WITH newest AS (
    SELECT row_key,
           max(CASE WHEN family = 'q1' AND qualifier = 'in_artid' THEN {'t': cell_ts, 'v': value} END).v AS art,
           max(CASE WHEN family = 'q1' AND qualifier = 'in_revid' THEN {'t': cell_ts, 'v': value} END).v AS rev
    FROM index_cells GROUP BY row_key)
SELECT make_timestamp(CAST(CAST(CAST(('0x' || hex(row_key)) AS UBIGINT) AS HUGEINT) - CASE WHEN substr(hex(row_key), 1, 1) >= '8' THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT) * 1000) AS ts,
       CAST(CAST(CAST(('0x' || hex(art)) AS UBIGINT) AS HUGEINT) - CASE WHEN substr(hex(art), 1, 1) >= '8' THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT) AS article_id,
       CAST(CAST(CAST(('0x' || hex(rev)) AS UBIGINT) AS HUGEINT) - CASE WHEN substr(hex(rev), 1, 1) >= '8' THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT) AS revision_id,
       CAST(make_timestamp(CAST(CAST(CAST(('0x' || hex(row_key)) AS UBIGINT) AS HUGEINT) - CASE WHEN substr(hex(row_key), 1, 1) >= '8' THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT) * 1000) AS DATE) AS day
FROM newest
WHERE octet_length(row_key) = 8 AND octet_length(art) = 8 AND octet_length(rev) = 8
