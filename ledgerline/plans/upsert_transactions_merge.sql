SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY RECEIVED_AT DESC,
        CUST_CC_NO NULLS FIRST, CUST_SSN NULLS FIRST, BRANCH_CODE NULLS FIRST,
        TRANSACTION_TYPE NULLS FIRST, TRANSACTION_VALUE NULLS FIRST, TIMEID NULLS FIRST) AS rn
    FROM clean_transactions)
WHERE rn = 1
