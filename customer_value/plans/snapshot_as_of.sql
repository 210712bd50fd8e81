-- Each customer's latest snapshot on or before 2022-06-15, if that date holds exactly one row.
WITH s AS (SELECT * FROM rfm_snapshots WHERE id_customer IS NOT NULL AND meta_created_at <= DATE '2022-06-15'),
latest AS (SELECT id_customer, max(meta_created_at) AS d FROM s GROUP BY id_customer),
picked AS (
    SELECT s.*, count(*) OVER (PARTITION BY s.id_customer) AS n
    FROM s JOIN latest l ON l.id_customer = s.id_customer AND l.d = s.meta_created_at
)
SELECT id_customer, recency, frequency, monetary, r_score, f_score, m_score, meta_created_at
FROM picked WHERE n = 1
