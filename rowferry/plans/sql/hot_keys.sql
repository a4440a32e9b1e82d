SELECT topic, msg_key,
       count(*) AS estimated_messages,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total_messages
FROM topic_messages
WHERE msg_key IS NOT NULL
GROUP BY topic, msg_key
QUALIFY estimated_messages * 500 >= total_messages
