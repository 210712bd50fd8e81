-- Deliveries pulled more than 1,200 seconds after the message was published.
WITH d AS (
    SELECT DISTINCT ack_id, message.message_id AS message_id,
           (epoch_us(received_at) - epoch_us(message.publish_time)) / 1e6 AS age_seconds
    FROM status_pulls
)
SELECT ack_id, message_id, CAST(age_seconds AS DOUBLE) AS age_seconds FROM d WHERE age_seconds > 1200
