SELECT * FROM clean_customers
