SELECT t.BRANCH_CODE, t.TXN_MONTH, count(*)::BIGINT AS TXN_COUNT,
       CAST(coalesce(sum(t.TRANSACTION_VALUE), 0) AS DECIMAL(18, 2)) AS TOTAL_VALUE,
       count(*) FILTER (WHERE t.TRANSACTION_VALUE < 0)::BIGINT AS REFUND_COUNT,
       any_value(b.BRANCH_CITY) AS BRANCH_CITY, any_value(b.BRANCH_STATE) AS BRANCH_STATE
FROM clean_transactions t LEFT JOIN bank_branches b ON t.BRANCH_CODE = b.BRANCH_CODE
WHERE t.TXN_MONTH IS NOT NULL
GROUP BY t.BRANCH_CODE, t.TXN_MONTH
