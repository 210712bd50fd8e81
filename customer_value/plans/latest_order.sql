-- Latest window order date per customer key.
SELECT id_customer, max(order_date) AS latest_order_date FROM order_summary WHERE order_date BETWEEN DATE '2022-09-25' - INTERVAL 720 DAY AND DATE '2022-09-25'
GROUP BY id_customer
