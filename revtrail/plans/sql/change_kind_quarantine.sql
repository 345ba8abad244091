-- Changes whose kind, trimmed and lower-cased, is not create, delete or restore; once per change_id.
SELECT DISTINCT change_id, kind, revision_id, article_id, arrived_at
FROM revision_changes
WHERE kind IS NULL OR lower(trim(kind)) NOT IN ('create', 'delete', 'restore')
