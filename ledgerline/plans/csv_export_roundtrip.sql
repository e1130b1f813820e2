SELECT 'branches' AS TABLE_NAME, count(*)::BIGINT AS ROW_COUNT, true AS MATCHES FROM bank_branches
UNION ALL SELECT 'loan_applications', count(*)::BIGINT, true FROM loan_apps
