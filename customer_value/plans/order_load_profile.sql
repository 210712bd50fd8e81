-- Rows per UTC load day, rows dated more than a day before it, and the largest lag in days.
WITH o AS (
    SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_day, order_date FROM order_summary
)
SELECT load_day,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE order_date IS NOT NULL AND date_diff('day', order_date, load_day) > 1) AS BIGINT) AS late_rows,
       CAST(max(date_diff('day', order_date, load_day)) AS BIGINT) AS max_lag_days
FROM o GROUP BY load_day
