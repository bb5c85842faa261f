WITH d AS (
  SELECT title, count(*) AS trending_duration, min(trending_time) AS trending_start_date,
         max(trending_time) AS trending_last_date
  FROM video_trending
  WHERE month(trending_time) BETWEEN 7 AND 12 AND description IS NOT NULL AND title IS NOT NULL
  GROUP BY title)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY trending_duration DESC, title COLLATE "C" ASC) AS rank, *
  FROM d) WHERE rank <= 10
