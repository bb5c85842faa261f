WITH base AS (
  SELECT * FROM video_trending
  WHERE month(trending_time) BETWEEN 7 AND 12 AND description IS NOT NULL AND title IS NOT NULL),
per_title AS (
  SELECT title, count(*) AS duration, max("like") AS "like", max("view") AS "view", max(dislike) AS dislike
  FROM base GROUP BY title),
lists AS (
  SELECT 'duration' AS list, title, duration AS measure FROM per_title
  UNION ALL SELECT 'like', title, "like" FROM per_title
  UNION ALL SELECT 'view', title, "view" FROM per_title
  UNION ALL SELECT 'dislike', title, dislike FROM per_title)
SELECT list, "rank", title, CAST(measure AS BIGINT) AS measure FROM (
  SELECT list, title, measure,
         row_number() OVER (PARTITION BY list ORDER BY measure DESC NULLS LAST, title COLLATE "C" ASC) AS "rank"
  FROM lists)
WHERE "rank" <= 10
