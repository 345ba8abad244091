-- Row keys of the cell export that are not 16 bytes long, with their cell count.
SELECT row_key, CAST(octet_length(row_key) AS INTEGER) AS key_length, count(*) AS cells
FROM revision_cells WHERE octet_length(row_key) <> 16 GROUP BY row_key
