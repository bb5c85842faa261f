WITH kept AS (
  SELECT * FROM video_trending
  WHERE month(trending_time) BETWEEN 7 AND 12 AND description IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id, trending_time ORDER BY ingested_at DESC, snapshot_id DESC) = 1),
steps AS (
  SELECT *, "view" - lag("view") OVER (PARTITION BY video_id ORDER BY trending_time) AS step FROM kept)
SELECT video_id, count(*) AS snapshots, min(trending_time) AS first_time, max(trending_time) AS last_time,
       first("view" ORDER BY trending_time) AS view_first, last("view" ORDER BY trending_time) AS view_last,
       first("like" ORDER BY trending_time) AS like_first, last("like" ORDER BY trending_time) AS like_last,
       max(step) AS jump,
       first(trending_time ORDER BY step DESC NULLS LAST, trending_time) FILTER (WHERE step IS NOT NULL) AS jump_time
FROM steps GROUP BY video_id
