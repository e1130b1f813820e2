SELECT CAST(coalesce(sum(TRANSACTION_VALUE), 0) AS DECIMAL(18, 2)) AS PREVIOUS_BALANCE
FROM clean_transactions
WHERE CUST_CC_NO = '4299000000000017' AND TXN_DATE < DATE '2018-11-01'
