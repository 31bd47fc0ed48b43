WITH calls AS (
    SELECT param_value AS chat, sent_utc, http_status IS NOT DISTINCT FROM 200 AS arrived,
           max(sent_utc) FILTER (http_status = 200) OVER (PARTITION BY param_value) AS last_arrival
    FROM (SELECT DISTINCT * FROM bot_requests) JOIN $split_url_params USING (request_id)
    WHERE param_name = 'chat_id'
)
SELECT company, chat_id, count(chat) AS requests, count(*) FILTER (arrived) AS delivered,
       max(last_arrival) AS last_delivered_utc,
       count(*) FILTER (NOT arrived AND (last_arrival IS NULL OR sent_utc > last_arrival)) AS failures_since
FROM $live_chats LEFT JOIN calls ON chat = chat_id::VARCHAR
GROUP BY ALL
