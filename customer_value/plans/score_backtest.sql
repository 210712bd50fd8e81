-- Who ordered within 90 days after each snapshot, from the single order rows.
WITH members AS (
    SELECT DISTINCT id_customer, meta_created_at, r_score, f_score, m_score
    FROM rfm_snapshots WHERE id_customer IS NOT NULL
)
SELECT m.meta_created_at, m.r_score, m.f_score, m.m_score,
       count(DISTINCT m.id_customer) AS n_customers,
       count(DISTINCT o.id_customer) AS n_returned,
       CAST(sum(o.sales_ar) AS DECIMAL(28, 2)) AS later_amount
FROM members m
LEFT JOIN order_summary o ON o.id_customer = m.id_customer
    AND o.order_date BETWEEN m.meta_created_at + 1 AND m.meta_created_at + 90
GROUP BY ALL
