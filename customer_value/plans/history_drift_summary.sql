-- Per history date and change kind: how many stored customer keys a recompute from
-- today's orders would add, remove, change or keep.
WITH new_rows AS (
WITH dates AS (
    SELECT DISTINCT meta_created_at AS run_date FROM rfm_snapshots
),
w AS (
    SELECT run_date, id_customer, order_date, sales_ar
    FROM dates JOIN order_summary o
      ON o.order_date BETWEEN run_date - INTERVAL 720 DAY AND run_date
),
r AS (
    SELECT run_date, id_customer, CAST(date_diff('day', max(order_date), run_date) AS BIGINT) AS recency
    FROM w GROUP BY run_date, id_customer
),
fm AS (
    SELECT run_date, id_customer, CAST(count(*) AS BIGINT) AS frequency, sum(sales_ar) AS monetary
    FROM w GROUP BY run_date, id_customer
),
r_ranked AS (
    SELECT run_date, recency,
           row_number() OVER (PARTITION BY run_date ORDER BY recency) AS rn,
           count(*) OVER (PARTITION BY run_date) AS n
    FROM r
),
r_cuts AS (
    SELECT run_date,
           max(CASE WHEN rn = greatest(1, (33 * n + 99) // 100) THEN recency END) AS r33,
           max(CASE WHEN rn = greatest(1, (67 * n + 99) // 100) THEN recency END) AS r67
    FROM r_ranked GROUP BY run_date
),
m_ranked AS (
    SELECT run_date, monetary,
           row_number() OVER (PARTITION BY run_date ORDER BY monetary) AS rn,
           count(*) OVER (PARTITION BY run_date) AS n
    FROM fm WHERE monetary IS NOT NULL
),
m_cuts AS (
    SELECT run_date,
           max(CASE WHEN rn = greatest(1, (33 * n + 99) // 100) THEN monetary END) AS m33,
           max(CASE WHEN rn = greatest(1, (67 * n + 99) // 100) THEN monetary END) AS m67
    FROM m_ranked GROUP BY run_date
)
SELECT r.id_customer,
       r.recency,
       fm.frequency,
       CAST(fm.monetary AS DECIMAL(28, 2)) AS monetary,
       CAST(CASE WHEN r.recency >= r67 THEN 1 WHEN r.recency >= r33 THEN 2 ELSE 3 END AS BIGINT) AS r_score,
       CAST(CASE WHEN fm.frequency >= 5 THEN 3 WHEN fm.frequency >= 2 THEN 2 ELSE 1 END AS BIGINT) AS f_score,
       CAST(CASE WHEN fm.monetary >= m67 THEN 3 WHEN fm.monetary >= m33 THEN 2 ELSE 1 END AS BIGINT) AS m_score,
       r.run_date AS meta_created_at
FROM r
LEFT JOIN fm ON fm.run_date = r.run_date AND fm.id_customer = r.id_customer
JOIN r_cuts rc ON rc.run_date = r.run_date
LEFT JOIN m_cuts mc ON mc.run_date = r.run_date
),
old_rows AS (SELECT * FROM rfm_snapshots),
per_key AS (
SELECT coalesce(o.meta_created_at, n.meta_created_at) AS meta_created_at, coalesce(o.id_customer, n.id_customer) AS id_customer,
       CASE WHEN count(o.id_customer_k) = 0 THEN 'added'
            WHEN count(n.id_customer_k) = 0 THEN 'removed'
            WHEN count(*) FILTER (WHERE NOT (
                   o.recency IS NOT DISTINCT FROM n.recency AND o.frequency IS NOT DISTINCT FROM n.frequency
               AND o.monetary IS NOT DISTINCT FROM n.monetary AND o.r_score IS NOT DISTINCT FROM n.r_score
               AND o.f_score IS NOT DISTINCT FROM n.f_score AND o.m_score IS NOT DISTINCT FROM n.m_score)) = 0 THEN 'same'
            ELSE 'changed' END AS change,
       CAST(count(o.id_customer_k) AS BIGINT) AS old_rows
FROM (SELECT *, 1 AS id_customer_k FROM old_rows) o
FULL OUTER JOIN (SELECT *, 1 AS id_customer_k FROM new_rows) n
  ON o.id_customer IS NOT DISTINCT FROM n.id_customer AND o.meta_created_at = n.meta_created_at
GROUP BY coalesce(o.meta_created_at, n.meta_created_at), coalesce(o.id_customer, n.id_customer)
)
SELECT meta_created_at, change, CAST(count(*) AS BIGINT) AS n_keys FROM per_key GROUP BY ALL
