SELECT channel_name, count(DISTINCT title) AS titles, count(*) AS snapshots,
       count(DISTINCT CAST(trending_time AS DATE)) AS trending_days, max("view") AS peak_views
FROM video_trending
WHERE month(trending_time) BETWEEN 7 AND 12 AND description IS NOT NULL AND channel_name IS NOT NULL
GROUP BY channel_name
