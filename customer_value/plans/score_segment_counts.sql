-- Customers per rerun and score combination; n_final counts those stored last of all.
WITH s AS (SELECT DISTINCT * FROM snapshot_reruns),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY id_customer, meta_created_at, rerun ORDER BY row_id DESC) AS in_rerun,
           row_number() OVER (PARTITION BY id_customer, meta_created_at ORDER BY row_id DESC) AS overall
    FROM s
)
SELECT meta_created_at, rerun, r_score, f_score, m_score,
       count(*) AS n_customers,
       count(*) FILTER (WHERE overall = 1) AS n_final
FROM ranked
WHERE in_rerun = 1
GROUP BY ALL
