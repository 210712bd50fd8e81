-- One exported row per order row (each input row exactly once), four columns unchanged.
SELECT order_nr, id_customer, payment_method, CAST(sales_br AS DOUBLE) AS sales_br FROM order_summary
