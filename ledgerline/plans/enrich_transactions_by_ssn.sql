SELECT t.*, c.FIRST_NAME, c.LAST_NAME, c.CUST_CITY, c.CUST_STATE, c.CUST_ZIP
FROM clean_transactions t JOIN clean_customers c ON t.CUST_SSN = c.SSN
