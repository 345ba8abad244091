-- Revisions decoded from 16-byte keys, timed by the first cell in (family, qualifier, newest) order.
WITH first_cells AS (
    SELECT row_key, cell_ts
    FROM revision_cells
    WHERE octet_length(row_key) = 16
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY family, qualifier, cell_ts DESC) = 1),
c AS (
    SELECT CAST(CAST(CAST(('0x' || substr(hex(row_key), 1, 16)) AS UBIGINT) AS HUGEINT) - CASE WHEN substr(substr(hex(row_key), 1, 16), 1, 1) >= '8' THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT) AS article_id,
           CAST(CAST(CAST(('0x' || substr(hex(row_key), 17, 16)) AS UBIGINT) AS HUGEINT) - CASE WHEN substr(substr(hex(row_key), 17, 16), 1, 1) >= '8' THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT) AS revision_id,
           make_timestamp(cell_ts * 1000) AS ts
    FROM first_cells)
SELECT article_id, revision_id, ts FROM c
