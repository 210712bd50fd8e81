-- Order rows failing each data check.
WITH t AS (
    SELECT count(*) AS total,
           count(*) FILTER (WHERE id_customer IS NULL) AS null_customer,
           count(*) FILTER (WHERE id_customer = '' OR regexp_matches(id_customer, '^\s|\s$')) AS untrimmed_customer,
           count(*) FILTER (WHERE order_date IS NULL) AS null_order_date,
           count(*) FILTER (WHERE order_date > CAST(timezone('UTC', loaded_at) AS DATE)) AS future_order_date,
           count(*) FILTER (WHERE sales_ar IS NULL) AS null_sales_ar,
           count(*) FILTER (WHERE sales_ar < 0) AS negative_sales_ar,
           count(*) FILTER (WHERE isnan(sales_br)) AS nan_sales_br
    FROM order_summary
),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM order_summary)),
r AS (
    SELECT count(*) AS n FROM (
        SELECT order_nr FROM order_summary GROUP BY order_nr HAVING count(DISTINCT loaded_at) > 1
    )
)
SELECT c.check, CAST(c.n AS BIGINT) AS n FROM (
    SELECT 'null_customer' AS check, null_customer AS n FROM t
    UNION ALL SELECT 'untrimmed_customer', untrimmed_customer FROM t
    UNION ALL SELECT 'null_order_date', null_order_date FROM t
    UNION ALL SELECT 'future_order_date', future_order_date FROM t
    UNION ALL SELECT 'null_sales_ar', null_sales_ar FROM t
    UNION ALL SELECT 'negative_sales_ar', negative_sales_ar FROM t
    UNION ALL SELECT 'nan_sales_br', nan_sales_br FROM t
    UNION ALL SELECT 'repeated_row', t.total - d.n FROM t, d
    UNION ALL SELECT 'restated_order', r.n FROM r
) AS c
