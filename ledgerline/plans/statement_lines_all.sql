SELECT t.CUST_CC_NO, date_trunc('month', t.TXN_DATE)::DATE AS PERIOD_START, t.TRANSACTION_ID, t.TIMEID,
       t.TRANSACTION_TYPE, t.TRANSACTION_VALUE, t.BRANCH_CODE
FROM clean_transactions t
WHERE t.TXN_DATE IS NOT NULL
  AND EXISTS (SELECT 1 FROM card_holder h WHERE h.CREDIT_CARD_NO = t.CUST_CC_NO)
