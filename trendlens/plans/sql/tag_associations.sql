WITH parts AS (
  SELECT video_id, unnest(string_split(tags, '|')) AS part
  FROM video_trending WHERE tags IS NOT NULL AND tags <> '[none]'),
carried AS (
  SELECT DISTINCT video_id,
         CASE WHEN length(part) >= 2 AND starts_with(part, '"') AND ends_with(part, '"')
              THEN substring(part, 2, length(part) - 2) ELSE part END AS tag
  FROM parts),
tagged AS (SELECT * FROM carried WHERE tag <> ''),
single AS (SELECT tag, count(*) AS videos FROM tagged GROUP BY tag),
pairs AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS videos
  FROM tagged a JOIN tagged b ON a.video_id = b.video_id AND a.tag < b.tag
  GROUP BY ALL)
SELECT tag_a, tag_b, p.videos, a.videos AS videos_a, b.videos AS videos_b,
       p.videos * (SELECT count(DISTINCT video_id) FROM video_trending)::DOUBLE / (a.videos::DOUBLE * b.videos) AS lift
FROM pairs p JOIN single a ON a.tag = tag_a JOIN single b ON b.tag = tag_b
