-- The export batch appended twice: every order row exactly twice.
SELECT order_nr, id_customer, payment_method, CAST(sales_br AS DOUBLE) AS sales_br FROM order_summary
UNION ALL
SELECT order_nr, id_customer, payment_method, CAST(sales_br AS DOUBLE) AS sales_br FROM order_summary
