-- Orders with the latest snapshot dated before them; contradicting scores are NULL.
WITH dated AS (
    SELECT id_customer, meta_created_at AS snapshot_date,
           count(DISTINCT (r_score, f_score, m_score)) = 1 AS agreed,
           min(r_score) AS r, min(f_score) AS f, min(m_score) AS m
    FROM rfm_snapshots
    GROUP BY id_customer, meta_created_at
)
SELECT o.order_nr, o.id_customer, o.order_date, o.sales_ar, d.snapshot_date,
       CASE WHEN d.agreed THEN d.r END AS r_score,
       CASE WHEN d.agreed THEN d.f END AS f_score,
       CASE WHEN d.agreed THEN d.m END AS m_score
FROM order_summary o
ASOF LEFT JOIN dated d ON o.id_customer = d.id_customer AND o.order_date > d.snapshot_date
