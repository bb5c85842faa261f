SELECT * FROM video_trending ORDER BY snapshot_id LIMIT 5
