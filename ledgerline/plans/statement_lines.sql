SELECT t.TRANSACTION_ID, t.TIMEID, t.TRANSACTION_TYPE, t.TRANSACTION_VALUE, t.BRANCH_CODE,
       h.FIRST_NAME, h.LAST_NAME
FROM clean_transactions t JOIN card_holder h ON t.CUST_CC_NO = h.CREDIT_CARD_NO
WHERE t.CUST_CC_NO = '4299000000000017'
  AND t.TXN_DATE >= DATE '2018-11-01' AND t.TXN_DATE < DATE '2018-12-01'
ORDER BY t.TIMEID, t.TRANSACTION_ID
