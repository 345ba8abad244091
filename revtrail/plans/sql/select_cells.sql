-- Every version of the WD:len and WD:minor cells.
SELECT * FROM revision_cells WHERE family = 'WD' AND qualifier IN ('len', 'minor')
