WITH h AS (SELECT * FROM video_trending WHERE month(trending_time) BETWEEN 7 AND 12)
SELECT * FROM (VALUES
  ('snapshot_id', 1, 'bigint', (SELECT count(snapshot_id) FROM h)),
  ('video_id', 2, 'string', (SELECT count(video_id) FROM h)),
  ('trending_time', 3, 'timestamp_ntz', (SELECT count(trending_time) FROM h)),
  ('title', 4, 'string', (SELECT count(title) FROM h)),
  ('channel_name', 5, 'string', (SELECT count(channel_name) FROM h)),
  ('publish_time', 6, 'timestamp_ntz', (SELECT count(publish_time) FROM h)),
  ('tags', 7, 'string', (SELECT count(tags) FROM h)),
  ('category_id', 8, 'bigint', (SELECT count(category_id) FROM h)),
  ('view', 9, 'bigint', (SELECT count("view") FROM h)),
  ('like', 10, 'bigint', (SELECT count("like") FROM h)),
  ('dislike', 11, 'bigint', (SELECT count(dislike) FROM h)),
  ('comment_count', 12, 'bigint', (SELECT count(comment_count) FROM h)),
  ('description', 13, 'string', (SELECT count(description) FROM h)),
  ('ingested_at', 14, 'timestamp_ntz', (SELECT count(ingested_at) FROM h))
) AS t(column_name, position, data_type, non_null)
