-- Recency, frequency and monetary per customer key (NULL keys as one group).
SELECT id_customer, CAST(date_diff('day', max(order_date), DATE '2022-09-25') AS BIGINT) AS recency,
       CAST(count(*) AS BIGINT) AS frequency, CAST(sum(sales_ar) AS DECIMAL(28, 2)) AS monetary
FROM order_summary WHERE order_date BETWEEN DATE '2022-09-25' - INTERVAL 720 DAY AND DATE '2022-09-25'
GROUP BY id_customer
