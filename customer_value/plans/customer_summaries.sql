-- Lifetime and last-12-month figures per customer as of 2022-09-25.
SELECT id_customer,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       count(*) AS lifetime_orders,
       CAST(sum(sales_ar) AS DECIMAL(28, 2)) AS lifetime_amount,
       count(*) FILTER (WHERE order_date >= DATE '2021-09-26') AS last_12m_orders,
       CAST(sum(sales_ar) FILTER (WHERE order_date >= DATE '2021-09-26') AS DECIMAL(28, 2)) AS last_12m_amount
FROM order_summary
WHERE order_date <= DATE '2022-09-25'
GROUP BY id_customer
