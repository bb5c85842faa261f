SELECT CAST(trending_time AS DATE) AS day, count(*) AS snapshots
FROM video_trending
WHERE month(trending_time) BETWEEN 7 AND 12 AND description IS NOT NULL
GROUP BY 1
