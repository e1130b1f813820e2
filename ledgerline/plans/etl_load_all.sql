SELECT 'customers' AS TABLE_NAME, count(*)::BIGINT AS ROW_COUNT FROM cardholders
UNION ALL SELECT 'branches', count(*)::BIGINT FROM bank_branches
UNION ALL SELECT 'transactions', count(*)::BIGINT FROM card_txns
UNION ALL SELECT 'loan_applications', count(*)::BIGINT FROM loan_apps
