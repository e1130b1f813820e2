SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY RECEIVED_AT,
        CREDIT_CARD_NO NULLS FIRST, CUST_SSN NULLS FIRST, BRANCH_CODE NULLS FIRST,
        TRANSACTION_TYPE NULLS FIRST, TRANSACTION_VALUE NULLS FIRST, "YEAR" NULLS FIRST,
        "MONTH" NULLS FIRST, "DAY" NULLS FIRST) AS rn
    FROM card_txns)
WHERE rn = 1
