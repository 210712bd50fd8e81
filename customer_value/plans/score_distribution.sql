-- Snapshot rows per run date and score combination.
SELECT meta_created_at, r_score, f_score, m_score, CAST(count(*) AS BIGINT) AS n_rows
FROM rfm_snapshots GROUP BY ALL
