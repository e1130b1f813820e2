WITH dated AS (
    SELECT CUST_CC_NO, TXN_MONTH FROM clean_transactions
    WHERE TXN_MONTH IS NOT NULL AND CUST_CC_NO IS NOT NULL
),
per_card AS (
    SELECT CUST_CC_NO, max(TXN_MONTH) AS LAST_TXN_MONTH,
           CAST(((SELECT max(TXN_MONTH) FROM dated) // 100 * 12 + (SELECT max(TXN_MONTH) FROM dated) % 100)
                - (max(TXN_MONTH) // 100 * 12 + max(TXN_MONTH) % 100) AS INTEGER) AS MONTHS_INACTIVE
    FROM dated GROUP BY CUST_CC_NO
)
SELECT h.CREDIT_CARD_NO, h.SSN, concat_ws(' ', h.FIRST_NAME, h.LAST_NAME) AS CUSTOMER_NAME,
       p.LAST_TXN_MONTH, p.MONTHS_INACTIVE
FROM per_card p JOIN card_holder h ON p.CUST_CC_NO = h.CREDIT_CARD_NO
WHERE p.MONTHS_INACTIVE >= 6
