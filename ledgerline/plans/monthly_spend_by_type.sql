SELECT TXN_MONTH, TRANSACTION_TYPE, count(*)::BIGINT AS TXN_COUNT,
       CAST(coalesce(sum(TRANSACTION_VALUE), 0) AS DECIMAL(18, 2)) AS TOTAL_VALUE,
       count(*) FILTER (WHERE TRANSACTION_VALUE < 0)::BIGINT AS REFUND_COUNT
FROM clean_transactions
WHERE TXN_MONTH IS NOT NULL
GROUP BY ALL
