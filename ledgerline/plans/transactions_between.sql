SELECT * FROM clean_transactions
WHERE TXN_DATE BETWEEN DATE '2017-12-20' AND DATE '2018-01-10'
ORDER BY TXN_DATE DESC, TRANSACTION_ID
