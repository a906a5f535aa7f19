SELECT * FROM orders_table
