WITH d AS (SELECT DISTINCT video_id, CAST(trending_time AS DATE) AS day FROM video_trending),
i AS (SELECT video_id, day, day - CAST(row_number() OVER (PARTITION BY video_id ORDER BY day) AS INTEGER) AS island FROM d),
r AS (SELECT video_id, island, count(*) AS run, min(day) AS f, max(day) AS l FROM i GROUP BY 1, 2)
SELECT video_id, CAST(sum(run) AS BIGINT) AS days, min(f) AS first_day, max(l) AS last_day, max(run) AS longest_streak
FROM r GROUP BY video_id
