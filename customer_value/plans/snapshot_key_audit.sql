-- Snapshot keys held by more than one row; distinct rows compare all columns, NULL equal to NULL.
SELECT id_customer, meta_created_at, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (id_customer, recency, frequency, monetary, r_score, f_score, m_score, meta_created_at)) AS BIGINT) AS n_distinct
FROM rfm_snapshots GROUP BY id_customer, meta_created_at HAVING count(*) > 1
