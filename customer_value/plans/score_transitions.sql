-- Score combination moves from 2022-06-05 to 2022-06-26 of customers with exactly one row on each date.
WITH a AS (
    SELECT id_customer, max(r_score) r, max(f_score) f, max(m_score) m FROM rfm_snapshots
    WHERE meta_created_at = DATE '2022-06-05' AND id_customer IS NOT NULL
    GROUP BY id_customer HAVING count(*) = 1
),
b AS (
    SELECT id_customer, max(r_score) r, max(f_score) f, max(m_score) m FROM rfm_snapshots
    WHERE meta_created_at = DATE '2022-06-26' AND id_customer IS NOT NULL
    GROUP BY id_customer HAVING count(*) = 1
)
SELECT a.r AS from_r, a.f AS from_f, a.m AS from_m, b.r AS to_r, b.f AS to_f, b.m AS to_m,
       CAST(count(*) AS BIGINT) AS n_customers
FROM a JOIN b USING (id_customer) GROUP BY ALL
