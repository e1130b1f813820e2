SELECT h.CUST_STATE, t.TXN_MONTH, count(*)::BIGINT AS TXN_COUNT,
       CAST(coalesce(sum(t.TRANSACTION_VALUE), 0) AS DECIMAL(18, 2)) AS TOTAL_VALUE
FROM clean_transactions t JOIN card_holder h ON t.CUST_CC_NO = h.CREDIT_CARD_NO
WHERE t.TXN_MONTH IS NOT NULL
GROUP BY ALL
