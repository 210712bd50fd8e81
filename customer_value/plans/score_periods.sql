-- Periods of unchanged scores: a row starts one unless the customer had the
-- same scores on the snapshot date just before.
WITH dates AS (
    SELECT d, lag(d) OVER (ORDER BY d) AS previous
    FROM (SELECT DISTINCT meta_created_at AS d FROM rfm_snapshots)
),
s AS (
    SELECT DISTINCT id_customer, meta_created_at AS d, r_score, f_score, m_score
    FROM rfm_snapshots WHERE id_customer IS NOT NULL
),
steady AS (
    SELECT * FROM s
    WHERE id_customer NOT IN (SELECT id_customer FROM s GROUP BY id_customer, d HAVING count(*) > 1)
),
marked AS (
    SELECT a.*, CASE WHEN b.id_customer IS NULL THEN 1 ELSE 0 END AS starts
    FROM steady a
    JOIN dates ON dates.d = a.d
    LEFT JOIN steady b ON b.id_customer = a.id_customer AND b.d = dates.previous
        AND b.r_score = a.r_score AND b.f_score = a.f_score AND b.m_score = a.m_score
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY id_customer ORDER BY d) AS period FROM marked
)
SELECT id_customer, min(d) AS valid_from, max(d) AS valid_to, r_score, f_score, m_score, count(*) AS n_dates
FROM numbered
GROUP BY id_customer, period, r_score, f_score, m_score
