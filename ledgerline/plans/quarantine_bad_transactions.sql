SELECT TRANSACTION_ID, RECEIVED_AT, REASON FROM (
    SELECT t.TRANSACTION_ID, t.RECEIVED_AT,
           CASE WHEN t.CREDIT_CARD_NO IS NULL THEN 'no_card'
                WHEN t.TXN_DATE IS NULL THEN 'bad_date'
                WHEN t.TRANSACTION_VALUE IS NULL THEN 'no_value'
                WHEN NOT EXISTS (SELECT 1 FROM cardholders c WHERE c.CREDIT_CARD_NO = t.CREDIT_CARD_NO)
                THEN 'unknown_card' END AS REASON
    FROM txns_dated t)
WHERE REASON IS NOT NULL
