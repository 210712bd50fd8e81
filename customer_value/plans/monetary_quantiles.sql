-- Exact percentile boundaries 0..100 of non-NULL customer monetary totals as of 2022-09-25.
WITH w AS (
    SELECT id_customer, sales_ar FROM order_summary
    WHERE order_date BETWEEN DATE '2022-09-25' - INTERVAL 720 DAY AND DATE '2022-09-25'
),
m AS (
    SELECT sum(sales_ar) AS monetary FROM w GROUP BY id_customer
),
ranked AS (
    SELECT monetary, row_number() OVER (ORDER BY monetary) AS rn, count(*) OVER () AS n
    FROM m WHERE monetary IS NOT NULL
)
SELECT CAST(k AS INTEGER) AS k, CAST(monetary AS DECIMAL(28, 2)) AS monetary
FROM range(0, 101) AS t(k) JOIN ranked ON rn = greatest(1, (k * n + 99) // 100)
