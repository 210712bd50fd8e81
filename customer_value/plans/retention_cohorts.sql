-- Customers by month of their first order, and their orders in each month since.
WITH known AS (
    SELECT id_customer, sales_ar,
           CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CAST(date_trunc('month', min(order_date) OVER (PARTITION BY id_customer)) AS DATE) AS cohort_month
    FROM order_summary
    WHERE id_customer IS NOT NULL AND order_date BETWEEN DATE '2020-01-01' AND DATE '2022-12-31'
), sizes AS (
    SELECT cohort_month, count(DISTINCT id_customer) AS cohort_size FROM known GROUP BY cohort_month
)
SELECT cohort_month, order_month, any_value(cohort_size) AS cohort_size,
       count(DISTINCT id_customer) AS n_customers, CAST(sum(sales_ar) AS DECIMAL(28, 2)) AS amount
FROM known JOIN sizes USING (cohort_month)
GROUP BY cohort_month, order_month
