-- Messages delivered under two or more distinct acknowledgement ids.
WITH d AS (
    SELECT DISTINCT ack_id, message.message_id AS message_id, delivery_attempt, received_at FROM status_pulls
)
SELECT message_id, CAST(count(*) AS BIGINT) AS deliveries, max(delivery_attempt) AS max_attempt,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM d GROUP BY message_id HAVING count(*) >= 2
