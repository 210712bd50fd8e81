-- Order rows dated in the 721-day window up to 2022-09-25.
SELECT id_customer, order_date, sales_ar FROM order_summary WHERE order_date BETWEEN DATE '2022-09-25' - INTERVAL 720 DAY AND DATE '2022-09-25'
