-- Per Sunday of 2022: window rows loaded after the run fired (Monday 08:00 Sydney, eight days later).
WITH dates AS (
    SELECT CAST(d AS DATE) AS run_date,
           timezone('Australia/Sydney', CAST(CAST(d AS DATE) + 8 AS TIMESTAMP) + INTERVAL 8 HOUR) AS fires_at
    FROM generate_series(DATE '2022-01-02', DATE '2022-12-25', INTERVAL 7 DAY) AS t(d)
),
late AS (
    SELECT run_date, count(*) AS late_rows, count(DISTINCT id_customer) AS late_customers
    FROM dates JOIN order_summary o
      ON o.order_date BETWEEN run_date - INTERVAL 720 DAY AND run_date AND o.loaded_at > fires_at
    GROUP BY run_date
)
SELECT d.run_date, d.fires_at,
       CAST(coalesce(late_rows, 0) AS BIGINT) AS late_rows,
       CAST(coalesce(late_customers, 0) AS BIGINT) AS late_customers
FROM dates d LEFT JOIN late l ON l.run_date = d.run_date
