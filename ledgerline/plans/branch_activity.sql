SELECT t.BRANCH_CODE, count(*)::BIGINT AS TXN_COUNT,
       CAST(coalesce(sum(t.TRANSACTION_VALUE), 0) AS DECIMAL(18, 2)) AS TOTAL_VALUE,
       any_value(b.BRANCH_CITY) AS BRANCH_CITY, any_value(b.BRANCH_STATE) AS BRANCH_STATE
FROM card_txns t LEFT JOIN bank_branches b ON t.BRANCH_CODE = b.BRANCH_CODE
GROUP BY t.BRANCH_CODE
