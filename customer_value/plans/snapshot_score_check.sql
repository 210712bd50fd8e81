-- Stored snapshot rows failing each cut-point-free score rule.
WITH t AS (
    SELECT
      count(*) FILTER (WHERE r_score IS NULL OR r_score NOT BETWEEN 1 AND 3
                          OR f_score IS NULL OR f_score NOT BETWEEN 1 AND 3
                          OR m_score IS NULL OR m_score NOT BETWEEN 1 AND 3) AS score_out_of_range,
      count(*) FILTER (WHERE recency IS NULL OR recency NOT BETWEEN 0 AND 720) AS recency_out_of_range,
      count(*) FILTER (WHERE f_score IS DISTINCT FROM
                       (CASE WHEN frequency >= 5 THEN 3 WHEN frequency >= 2 THEN 2 ELSE 1 END)) AS f_score_mismatch,
      count(*) FILTER (WHERE id_customer IS NULL AND (f_score <> 1 OR m_score <> 1)) AS null_key_scores
    FROM rfm_snapshots
)
SELECT 'score_out_of_range' AS check, CAST(score_out_of_range AS BIGINT) AS n FROM t
UNION ALL SELECT 'recency_out_of_range', CAST(recency_out_of_range AS BIGINT) FROM t
UNION ALL SELECT 'f_score_mismatch', CAST(f_score_mismatch AS BIGINT) FROM t
UNION ALL SELECT 'null_key_scores', CAST(null_key_scores AS BIGINT) FROM t
