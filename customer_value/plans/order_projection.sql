-- The export's four typed columns of every order row.
SELECT order_nr, id_customer, payment_method, CAST(sales_br AS DOUBLE) AS sales_br FROM order_summary
