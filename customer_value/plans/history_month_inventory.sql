-- Rows, snapshot dates and NULL-key rows per month of the history.
SELECT CAST(date_trunc('month', meta_created_at) AS DATE) AS snapshot_month,
       count(*) AS n_rows,
       count(DISTINCT meta_created_at) AS n_dates,
       count(*) FILTER (WHERE id_customer IS NULL) AS null_key_rows
FROM rfm_snapshots
GROUP BY 1
