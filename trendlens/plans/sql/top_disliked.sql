WITH s AS (
  SELECT title, min(dislike) AS dislike_min, max(dislike) AS dislike_max, avg(dislike) AS dislike_mean,
         CAST(coalesce(sum(dislike), 0) AS BIGINT) AS dislike_sum
  FROM video_trending
  WHERE month(trending_time) BETWEEN 7 AND 12 AND description IS NOT NULL AND title IS NOT NULL
  GROUP BY title)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY dislike_max DESC NULLS LAST, title COLLATE "C" ASC) AS rank, *
  FROM s) WHERE rank <= 10
