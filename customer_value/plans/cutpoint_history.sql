-- The four exact cut points and the customer count for each Sunday of 2022.
WITH dates AS (
    SELECT CAST(d AS DATE) AS run_date
    FROM generate_series(DATE '2022-01-02', DATE '2022-12-25', INTERVAL 7 DAY) AS t(d)
),
w AS (
    SELECT run_date, id_customer, order_date, sales_ar
    FROM dates JOIN order_summary o
      ON o.order_date BETWEEN run_date - INTERVAL 720 DAY AND run_date
),
g AS (
    SELECT run_date, id_customer, date_diff('day', max(order_date), run_date) AS recency,
           sum(sales_ar) AS monetary
    FROM w GROUP BY run_date, id_customer
),
r_ranked AS (
    SELECT run_date, recency,
           row_number() OVER (PARTITION BY run_date ORDER BY recency) AS rn,
           count(*) OVER (PARTITION BY run_date) AS n
    FROM g
),
r_cuts AS (
    SELECT run_date, max(n) AS n_customers,
           max(CASE WHEN rn = greatest(1, (33 * n + 99) // 100) THEN recency END) AS r33,
           max(CASE WHEN rn = greatest(1, (67 * n + 99) // 100) THEN recency END) AS r67
    FROM r_ranked GROUP BY run_date
),
m_ranked AS (
    SELECT run_date, monetary,
           row_number() OVER (PARTITION BY run_date ORDER BY monetary) AS rn,
           count(*) OVER (PARTITION BY run_date) AS n
    FROM g WHERE monetary IS NOT NULL
),
m_cuts AS (
    SELECT run_date,
           max(CASE WHEN rn = greatest(1, (33 * n + 99) // 100) THEN monetary END) AS m33,
           max(CASE WHEN rn = greatest(1, (67 * n + 99) // 100) THEN monetary END) AS m67
    FROM m_ranked GROUP BY run_date
)
SELECT rc.run_date, CAST(n_customers AS BIGINT) AS n_customers,
       CAST(r33 AS BIGINT) AS r33, CAST(r67 AS BIGINT) AS r67,
       CAST(m33 AS DECIMAL(28, 2)) AS m33, CAST(m67 AS DECIMAL(28, 2)) AS m67
FROM r_cuts rc LEFT JOIN m_cuts mc ON mc.run_date = rc.run_date
