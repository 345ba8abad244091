-- The first revision of each revision's chain of valid parent links, and the number of links.
WITH RECURSIVE h AS (
    SELECT revision_id, article_id, ts, parent_id
    FROM (SELECT revision_id, article_id, ts, parent_id,
                 row_number() OVER (PARTITION BY revision_id ORDER BY ingested_at DESC) AS rn
          FROM revisions)
    WHERE rn = 1 AND article_id IS NOT NULL AND ts IS NOT NULL),
links AS (
    SELECT c.revision_id, c.article_id, p.revision_id AS parent
    FROM h c LEFT JOIN h p
      ON c.parent_id = p.revision_id AND p.article_id = c.article_id
     AND p.ts <= c.ts AND p.revision_id <> c.revision_id),
walk(revision_id, root, depth) AS (
    SELECT revision_id, revision_id, 0 FROM links WHERE parent IS NULL
    UNION ALL
    SELECT l.revision_id, w.root, w.depth + 1 FROM links l JOIN walk w ON l.parent = w.revision_id)
SELECT l.revision_id, l.article_id, w.root AS root_revision_id, w.depth
FROM links l LEFT JOIN walk w USING (revision_id)
