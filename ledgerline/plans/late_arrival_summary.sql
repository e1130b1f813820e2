SELECT TXN_MONTH, count(*)::BIGINT AS ROW_COUNT,
       count(*) FILTER (WHERE RECEIVED_AT >= timezone('UTC',
           CAST(date_trunc('month', TXN_DATE) + INTERVAL 1 MONTH + INTERVAL 7 DAY AS TIMESTAMP)))::BIGINT AS LATE_COUNT,
       CAST(max(date_diff('day', TXN_DATE, CAST(timezone('UTC', RECEIVED_AT) AS DATE))) AS INTEGER) AS MAX_DELAY_DAYS
FROM clean_transactions WHERE TXN_DATE IS NOT NULL
GROUP BY TXN_MONTH
