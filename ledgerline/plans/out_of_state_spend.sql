WITH branch_state AS (
    SELECT BRANCH_CODE, BRANCH_STATE
    FROM (SELECT BRANCH_CODE, BRANCH_STATE,
                 row_number() OVER (PARTITION BY BRANCH_CODE
                                    ORDER BY try_strptime(LAST_UPDATED, '%Y-%m-%dT%H:%M:%S.%g%z') DESC NULLS LAST,
                                             BRANCH_STATE NULLS FIRST) AS rn
          FROM bank_branches WHERE BRANCH_CODE IS NOT NULL)
    WHERE rn = 1
),
located AS (
    SELECT upper(trim(h.CUST_STATE)) AS CUST_STATE, t.TXN_MONTH, t.TRANSACTION_VALUE,
           coalesce(upper(trim(b.BRANCH_STATE)) <> upper(trim(h.CUST_STATE)), false) AS AWAY
    FROM clean_transactions t
    JOIN card_holder h ON t.CUST_CC_NO = h.CREDIT_CARD_NO
    LEFT JOIN branch_state b ON t.BRANCH_CODE = b.BRANCH_CODE
    WHERE t.TXN_MONTH IS NOT NULL
)
SELECT CUST_STATE, TXN_MONTH, count(*)::BIGINT AS TXN_COUNT,
       CAST(coalesce(sum(TRANSACTION_VALUE), 0) AS DECIMAL(18, 2)) AS TOTAL_VALUE,
       count(*) FILTER (WHERE AWAY)::BIGINT AS OUT_OF_STATE_COUNT,
       CAST(coalesce(sum(TRANSACTION_VALUE) FILTER (WHERE AWAY), 0) AS DECIMAL(18, 2)) AS OUT_OF_STATE_VALUE
FROM located
GROUP BY CUST_STATE, TXN_MONTH
