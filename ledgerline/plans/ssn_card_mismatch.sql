WITH holders AS (
    SELECT CREDIT_CARD_NO, list_sort(list_distinct(list(SSN))) AS HOLDER_SSNS
    FROM cardholders WHERE CREDIT_CARD_NO IS NOT NULL GROUP BY CREDIT_CARD_NO
)
SELECT t.TRANSACTION_ID, t.CUST_CC_NO, t.CUST_SSN, h.HOLDER_SSNS
FROM clean_transactions t JOIN holders h ON t.CUST_CC_NO = h.CREDIT_CARD_NO
WHERE t.CUST_SSN IS NULL OR NOT list_contains(h.HOLDER_SSNS, t.CUST_SSN)
