SELECT r.REQUEST_ID, count(t.TRANSACTION_ID)::BIGINT AS TXN_COUNT,
       CAST(coalesce(sum(t.TRANSACTION_VALUE), 0) AS DECIMAL(18, 2)) AS TOTAL_VALUE
FROM validated_requests r
LEFT JOIN clean_transactions t ON t.TXN_DATE BETWEEN r.START_DATE AND r.END_DATE
WHERE r.IS_VALID AND r.OPERATION = 'range'
GROUP BY r.REQUEST_ID
