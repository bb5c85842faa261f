WITH items AS (
  SELECT doc_id, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM category_docs),
lookup AS (
  SELECT item.id AS id, item.snippet.title AS title FROM items WHERE item.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item.id ORDER BY doc_id DESC, pos DESC) = 1),
firsts AS (
  SELECT * FROM video_trending
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY trending_time, snapshot_id) = 1),
hours AS (
  SELECT category_id, (epoch_us(trending_time) - epoch_us(publish_time)) / 3600000000.0 AS h FROM firsts)
SELECT category_id, title AS category_title, count(*) AS videos,
       quantile_cont(h, 0.25) AS q25, quantile_cont(h, 0.5) AS q50, quantile_cont(h, 0.75) AS q75
FROM hours LEFT JOIN lookup ON id = CAST(category_id AS VARCHAR)
GROUP BY category_id, title
