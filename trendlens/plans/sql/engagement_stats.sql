SELECT title,
  min("view") AS view_min, max("view") AS view_max, avg("view") AS view_mean, CAST(coalesce(sum("view"), 0) AS BIGINT) AS view_sum,
  min("like") AS like_min, max("like") AS like_max, avg("like") AS like_mean, CAST(coalesce(sum("like"), 0) AS BIGINT) AS like_sum,
  min(dislike) AS dislike_min, max(dislike) AS dislike_max, avg(dislike) AS dislike_mean, CAST(coalesce(sum(dislike), 0) AS BIGINT) AS dislike_sum
FROM video_trending
WHERE month(trending_time) BETWEEN 7 AND 12 AND description IS NOT NULL AND title IS NOT NULL
GROUP BY title
