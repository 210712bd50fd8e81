-- Scores as of 2022-09-25 from all order rows and from the last row of each
-- order, side by side where they differ.
WITH clean AS (
    SELECT * FROM order_summary
    QUALIFY row_number() OVER (PARTITION BY order_nr ORDER BY loaded_at DESC) = 1
),
rows AS (
    SELECT 'stored' AS source, id_customer, order_date, sales_ar FROM order_summary
    UNION ALL
    SELECT 'clean', id_customer, order_date, sales_ar FROM clean
),
metrics AS (
    SELECT source, id_customer, DATE '2022-09-25' - max(order_date) AS recency,
           count(*) AS frequency, sum(sales_ar) AS monetary
    FROM rows WHERE order_date BETWEEN DATE '2022-09-25' - 720 AND DATE '2022-09-25'
    GROUP BY source, id_customer
),
cuts AS (
    SELECT source,
           list_sort(list(recency)) AS r,
           list_sort(list(monetary) FILTER (WHERE monetary IS NOT NULL)) AS m
    FROM metrics GROUP BY source
),
scores AS (
    SELECT source, id_customer,
           CAST(CASE WHEN recency >= r[greatest(1, (67 * len(r) + 99) // 100)] THEN 1
                     WHEN recency >= r[greatest(1, (33 * len(r) + 99) // 100)] THEN 2 ELSE 3 END AS BIGINT) AS r_score,
           CAST(CASE WHEN id_customer IS NULL THEN 1
                     WHEN frequency >= 5 THEN 3 WHEN frequency >= 2 THEN 2 ELSE 1 END AS BIGINT) AS f_score,
           CAST(CASE WHEN id_customer IS NULL THEN 1
                     WHEN monetary >= m[greatest(1, (67 * len(m) + 99) // 100)] THEN 3
                     WHEN monetary >= m[greatest(1, (33 * len(m) + 99) // 100)] THEN 2 ELSE 1 END AS BIGINT) AS m_score
    FROM metrics JOIN cuts USING (source)
)
SELECT coalesce(s.id_customer, c.id_customer) AS id_customer, s.r_score, s.f_score, s.m_score,
       c.r_score AS clean_r_score, c.f_score AS clean_f_score, c.m_score AS clean_m_score
FROM (SELECT * FROM scores WHERE source = 'stored') s
FULL JOIN (SELECT * FROM scores WHERE source = 'clean') c ON c.id_customer IS NOT DISTINCT FROM s.id_customer
WHERE (s.r_score, s.f_score, s.m_score) IS DISTINCT FROM (c.r_score, c.f_score, c.m_score)
