SELECT TRANSACTION_TYPE, count(*)::BIGINT AS TRANSACTION_COUNT
FROM card_txns GROUP BY TRANSACTION_TYPE
ORDER BY TRANSACTION_COUNT DESC, TRANSACTION_TYPE ASC NULLS FIRST
