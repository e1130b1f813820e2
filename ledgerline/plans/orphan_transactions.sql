SELECT TRANSACTION_ID, CUST_CC_NO, CUST_SSN, TRANSACTION_VALUE, TXN_DATE
FROM clean_transactions t
WHERE CUST_CC_NO IS NULL
   OR NOT EXISTS (SELECT 1 FROM cardholders c WHERE c.CREDIT_CARD_NO = t.CUST_CC_NO)
