SELECT CUST_CC_NO, TXN_DATE, count(*)::BIGINT AS TXN_COUNT,
       CAST(coalesce(sum(TRANSACTION_VALUE), 0) AS DECIMAL(18, 2)) AS TOTAL_VALUE
FROM clean_transactions
WHERE CUST_CC_NO IS NOT NULL AND TXN_DATE IS NOT NULL
GROUP BY CUST_CC_NO, TXN_DATE
HAVING count(*) > 10 OR coalesce(sum(TRANSACTION_VALUE), 0) > 1000.00
