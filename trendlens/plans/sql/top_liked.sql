WITH s AS (
  SELECT title, min("like") AS like_min, max("like") AS like_max, avg("like") AS like_mean,
         CAST(coalesce(sum("like"), 0) AS BIGINT) AS like_sum
  FROM video_trending
  WHERE month(trending_time) BETWEEN 7 AND 12 AND description IS NOT NULL AND title IS NOT NULL
  GROUP BY title)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY like_max DESC NULLS LAST, title COLLATE "C" ASC) AS rank, *
  FROM s) WHERE rank <= 10
