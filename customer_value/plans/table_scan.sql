-- The order table exactly as stored.
SELECT * FROM order_summary
