SELECT doc_id, CAST(pos - 1 AS BIGINT) AS position, item.id AS id, item.snippet.title AS title,
       item.snippet.channelId AS channel_id, item.snippet.assignable AS assignable
FROM (SELECT doc_id, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM category_docs)
