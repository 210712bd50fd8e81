-- Customer scores as of 2022-09-25 with exact cut points, written as two
-- aggregates and a left join (the NULL key fails the join) so that it checks
-- the single-aggregate plan independently.  Boundary k of n sorted values is
-- the value at one-based rank max(1, ceil(k * n / 100)).
WITH w AS (
    SELECT id_customer, order_date, sales_ar
    FROM order_summary
    WHERE order_date BETWEEN DATE '2022-09-25' - INTERVAL 720 DAY AND DATE '2022-09-25'
),
r AS (
    SELECT id_customer, CAST(date_diff('day', max(order_date), DATE '2022-09-25') AS BIGINT) AS recency
    FROM w GROUP BY id_customer
),
fm AS (
    SELECT id_customer, CAST(count(*) AS BIGINT) AS frequency, sum(sales_ar) AS monetary
    FROM w GROUP BY id_customer
),
r_ranked AS (
    SELECT recency, row_number() OVER (ORDER BY recency) AS rn, count(*) OVER () AS n FROM r
),
r_cuts AS (
    SELECT max(CASE WHEN rn = greatest(1, (33 * n + 99) // 100) THEN recency END) AS r33,
           max(CASE WHEN rn = greatest(1, (67 * n + 99) // 100) THEN recency END) AS r67
    FROM r_ranked
),
m_ranked AS (
    SELECT monetary, row_number() OVER (ORDER BY monetary) AS rn, count(*) OVER () AS n
    FROM fm WHERE monetary IS NOT NULL
),
m_cuts AS (
    SELECT max(CASE WHEN rn = greatest(1, (33 * n + 99) // 100) THEN monetary END) AS m33,
           max(CASE WHEN rn = greatest(1, (67 * n + 99) // 100) THEN monetary END) AS m67
    FROM m_ranked
)
SELECT r.id_customer,
       r.recency,
       fm.frequency,
       CAST(fm.monetary AS DECIMAL(28, 2)) AS monetary,
       CAST(CASE WHEN r.recency >= r67 THEN 1 WHEN r.recency >= r33 THEN 2 ELSE 3 END AS BIGINT) AS r_score,
       CAST(CASE WHEN fm.frequency >= 5 THEN 3 WHEN fm.frequency >= 2 THEN 2 ELSE 1 END AS BIGINT) AS f_score,
       CAST(CASE WHEN fm.monetary >= m67 THEN 3 WHEN fm.monetary >= m33 THEN 2 ELSE 1 END AS BIGINT) AS m_score,
       DATE '2022-09-25' AS meta_created_at
FROM r
LEFT JOIN fm ON fm.id_customer = r.id_customer
CROSS JOIN r_cuts
CROSS JOIN m_cuts
