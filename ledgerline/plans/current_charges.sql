SELECT count(*)::BIGINT AS LINE_COUNT,
       CAST(coalesce(sum(t.TRANSACTION_VALUE), 0) AS DECIMAL(18, 2)) AS CURRENT_CHARGES
FROM clean_transactions t JOIN card_holder h ON t.CUST_CC_NO = h.CREDIT_CARD_NO
WHERE t.CUST_CC_NO = '4299000000000017'
  AND t.TXN_DATE >= DATE '2018-11-01' AND t.TXN_DATE < DATE '2018-12-01'
