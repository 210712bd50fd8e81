-- The order mart's order table through the registry: its required columns, every row.
SELECT id_customer, order_date, sales_ar FROM order_summary
