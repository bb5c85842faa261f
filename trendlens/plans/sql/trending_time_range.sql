SELECT 'all' AS stage, min(trending_time) AS first_time, max(trending_time) AS last_time, count(*) AS rows
FROM video_trending
UNION ALL
SELECT 'second_half', min(trending_time), max(trending_time), count(*)
FROM video_trending WHERE month(trending_time) BETWEEN 7 AND 12
