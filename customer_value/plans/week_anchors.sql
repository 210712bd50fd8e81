-- Monday of the week, the Sunday and the Saturday before it, per distinct order date.
SELECT order_date,
       CAST(order_date - CAST(isodow(order_date) - 1 AS INTEGER) AS DATE) AS monday_of_week,
       CAST(order_date - CAST(isodow(order_date) AS INTEGER) AS DATE) AS last_sunday,
       CAST(order_date - CAST(isodow(order_date) + 1 AS INTEGER) AS DATE) AS last_saturday
FROM (SELECT DISTINCT order_date FROM order_summary WHERE order_date IS NOT NULL)
