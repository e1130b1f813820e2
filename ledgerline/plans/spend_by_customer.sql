SELECT concat_ws(' ', c.FIRST_NAME, c.LAST_NAME) AS CUSTOMER_NAME,
       CAST(coalesce(sum(t.TRANSACTION_VALUE), 0) AS DECIMAL(18, 2)) AS TOTAL_SPENT
FROM clean_transactions t JOIN clean_customers c ON t.CUST_SSN = c.SSN
GROUP BY 1
