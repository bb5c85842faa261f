SELECT min(snapshot_id) AS first_snapshot_id, count(*) AS copies, video_id, trending_time
FROM video_trending
GROUP BY video_id, trending_time, title, channel_name, publish_time, tags, category_id, "view", "like",
         dislike, comment_count, description, ingested_at
HAVING count(*) >= 2
