SELECT snapshot_id, video_id, trending_time, ingested_at,
       (epoch_us(ingested_at) - epoch_us(trending_time)) / 3600000000.0 AS delay_hours
FROM video_trending
WHERE (epoch_us(ingested_at) - epoch_us(trending_time)) / 3600000000.0 > 24
