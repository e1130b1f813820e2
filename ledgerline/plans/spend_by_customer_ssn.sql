WITH per_ssn AS (
    SELECT CUST_SSN, sum(TRANSACTION_VALUE) AS S FROM clean_transactions
    WHERE CUST_SSN IS NOT NULL GROUP BY CUST_SSN
),
named AS (
    SELECT SSN, CUSTOMER_NAME FROM (
        SELECT SSN, concat_ws(' ', FIRST_NAME, LAST_NAME) AS CUSTOMER_NAME,
               row_number() OVER (PARTITION BY SSN ORDER BY UPDATED_AT DESC NULLS LAST,
                                  concat_ws(' ', FIRST_NAME, LAST_NAME)) AS rn
        FROM customers_updated) WHERE rn = 1
)
SELECT n.SSN, n.CUSTOMER_NAME, CAST(coalesce(p.S, 0) AS DECIMAL(18, 2)) AS TOTAL_SPENT
FROM named n JOIN per_ssn p ON p.CUST_SSN = n.SSN
