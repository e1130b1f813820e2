SELECT CUST_STATE, count(*)::BIGINT AS CUSTOMER_COUNT FROM cardholders GROUP BY CUST_STATE
ORDER BY CUSTOMER_COUNT DESC, CUST_STATE ASC NULLS FIRST LIMIT 10
