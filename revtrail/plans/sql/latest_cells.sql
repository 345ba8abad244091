-- Newest value of each WD column per row key; equal versions go to the greater value.
SELECT row_key,
       max(CASE WHEN family = 'WD' AND qualifier = 'comment' THEN {'t': cell_ts, 'v': value} END).v AS comment,
       max(CASE WHEN family = 'WD' AND qualifier = 'contributor' THEN {'t': cell_ts, 'v': value} END).v AS contributor,
       max(CASE WHEN family = 'WD' AND qualifier = 'len' THEN {'t': cell_ts, 'v': value} END).v AS len,
       max(CASE WHEN family = 'WD' AND qualifier = 'minor' THEN {'t': cell_ts, 'v': value} END).v AS minor,
       max(CASE WHEN family = 'WD' AND qualifier = 'sha1' THEN {'t': cell_ts, 'v': value} END).v AS sha1
FROM revision_cells GROUP BY row_key
