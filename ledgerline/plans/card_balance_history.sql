SELECT CUST_CC_NO, TXN_MONTH, CAST(coalesce(S, 0) AS DECIMAL(18, 2)) AS MONTH_TOTAL,
       CAST(coalesce(sum(S) OVER (PARTITION BY CUST_CC_NO ORDER BY TXN_MONTH
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(18, 2)) AS RUNNING_BALANCE
FROM (SELECT CUST_CC_NO, TXN_MONTH, sum(TRANSACTION_VALUE) AS S
      FROM clean_transactions WHERE CUST_CC_NO IS NOT NULL AND TXN_MONTH IS NOT NULL GROUP BY ALL)
