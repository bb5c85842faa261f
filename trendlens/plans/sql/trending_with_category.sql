WITH it AS (
  SELECT doc_id, pos, item.id AS id, item.snippet.title AS title
  FROM (SELECT doc_id, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM category_docs)),
lookup AS (
  SELECT id, title FROM (
    SELECT id, title, row_number() OVER (PARTITION BY id ORDER BY doc_id DESC, pos DESC) AS r
    FROM it WHERE id IS NOT NULL) WHERE r = 1)
SELECT v.snapshot_id, v.category_id, l.title AS category_title
FROM video_trending v LEFT JOIN lookup l ON CAST(v.category_id AS VARCHAR) = l.id
WHERE month(v.trending_time) BETWEEN 7 AND 12 AND v.description IS NOT NULL
