SELECT c.CUST_ZIP, CAST(year(t.TXN_DATE) AS INTEGER) AS TRANSACTION_YEAR,
       CAST(month(t.TXN_DATE) AS INTEGER) AS TRANSACTION_MONTH, count(*)::BIGINT AS TXN_COUNT,
       CAST(coalesce(sum(t.TRANSACTION_VALUE), 0) AS DECIMAL(18, 2)) AS TOTAL_VALUE
FROM clean_transactions t JOIN clean_customers c ON t.CUST_SSN = c.SSN
WHERE c.CUST_ZIP IS NOT NULL AND t.TXN_DATE IS NOT NULL
GROUP BY ALL
