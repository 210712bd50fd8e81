-- Exact percentile boundaries 0..100 of customer recency as of 2022-09-25.
WITH w AS (
    SELECT id_customer, order_date FROM order_summary
    WHERE order_date BETWEEN DATE '2022-09-25' - INTERVAL 720 DAY AND DATE '2022-09-25'
),
r AS (
    SELECT date_diff('day', max(order_date), DATE '2022-09-25') AS recency FROM w GROUP BY id_customer
),
ranked AS (
    SELECT recency, row_number() OVER (ORDER BY recency) AS rn, count(*) OVER () AS n FROM r
)
SELECT CAST(k AS INTEGER) AS k, CAST(recency AS BIGINT) AS recency
FROM range(0, 101) AS t(k) JOIN ranked ON rn = greatest(1, (k * n + 99) // 100)
