SELECT c.FIRST_NAME, c.LAST_NAME, t.TRANSACTION_ID, t.TRANSACTION_TYPE, t.TRANSACTION_VALUE,
       CAST(month(t.TXN_DATE) AS INTEGER) AS TRANSACTION_MONTH,
       CAST(year(t.TXN_DATE) AS INTEGER) AS TRANSACTION_YEAR,
       CAST(day(t.TXN_DATE) AS INTEGER) AS TRANSACTION_DAY
FROM clean_transactions t JOIN clean_customers c ON t.CUST_SSN = c.SSN
WHERE c.CUST_ZIP = '08801' AND t.TXN_DATE >= DATE '2017-03-01' AND t.TXN_DATE < DATE '2017-04-01'
ORDER BY TRANSACTION_DAY DESC, t.TRANSACTION_ID
