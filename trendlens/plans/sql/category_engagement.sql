WITH it AS (
  SELECT doc_id, pos, item.id AS id, item.snippet.title AS title
  FROM (SELECT doc_id, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM category_docs)),
lookup AS (
  SELECT id, title FROM (
    SELECT id, title, row_number() OVER (PARTITION BY id ORDER BY doc_id DESC, pos DESC) AS r
    FROM it WHERE id IS NOT NULL) WHERE r = 1),
s AS (
  SELECT category_id, count(*) AS snapshots, count(DISTINCT video_id) AS videos, count(DISTINCT title) AS titles
  FROM video_trending
  WHERE month(trending_time) BETWEEN 7 AND 12 AND description IS NOT NULL
  GROUP BY category_id)
SELECT s.category_id, l.title AS category_title, s.snapshots, s.videos, s.titles
FROM s LEFT JOIN lookup l ON CAST(s.category_id AS VARCHAR) = l.id
