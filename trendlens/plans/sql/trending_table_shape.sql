SELECT 'loaded' AS stage, count(*) AS rows, CAST(14 AS BIGINT) AS columns FROM video_trending
UNION ALL
SELECT 'second_half', count(*), 14 FROM video_trending WHERE month(trending_time) BETWEEN 7 AND 12
UNION ALL
SELECT 'with_description', count(*), 14 FROM video_trending
WHERE month(trending_time) BETWEEN 7 AND 12 AND description IS NOT NULL
