-- Every order row paired with each Sunday of 2022 whose 721-day window holds it.
WITH dates AS (
    SELECT CAST(d AS DATE) AS run_date
    FROM generate_series(DATE '2022-01-02', DATE '2022-12-25', INTERVAL 7 DAY) AS t(d)
)
SELECT run_date, order_nr, id_customer, order_date, sales_ar
FROM dates JOIN order_summary o
  ON o.order_date BETWEEN run_date - INTERVAL 720 DAY AND run_date
