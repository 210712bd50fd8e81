-- One exported row per order row, four columns copied unchanged.
SELECT order_nr, id_customer, payment_method, CAST(sales_br AS DOUBLE) AS sales_br FROM order_summary
