WITH it AS (
  SELECT doc_id, pos, item.id AS id, item.snippet.title AS title
  FROM (SELECT doc_id, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM category_docs)),
ranked AS (
  SELECT id, title, row_number() OVER (PARTITION BY id ORDER BY doc_id DESC, pos DESC) AS r
  FROM it WHERE id IS NOT NULL)
SELECT id AS category_id, title FROM ranked WHERE r = 1
