WITH s AS (
  SELECT title, min("view") AS view_min, max("view") AS view_max, avg("view") AS view_mean,
         CAST(coalesce(sum("view"), 0) AS BIGINT) AS view_sum
  FROM video_trending
  WHERE month(trending_time) BETWEEN 7 AND 12 AND description IS NOT NULL AND title IS NOT NULL
  GROUP BY title)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY view_max DESC NULLS LAST, title COLLATE "C" ASC) AS rank, *
  FROM s) WHERE rank <= 10
