-- Index cells without the article cells of keys that have no revision cell.
SELECT * FROM index_cells
WHERE NOT (family = 'q1' AND qualifier = 'in_artid'
           AND row_key NOT IN (SELECT row_key FROM index_cells WHERE family = 'q1' AND qualifier = 'in_revid'))
