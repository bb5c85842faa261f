-- July to December of any year, description present
SELECT * FROM video_trending
WHERE month(trending_time) BETWEEN 7 AND 12 AND description IS NOT NULL
