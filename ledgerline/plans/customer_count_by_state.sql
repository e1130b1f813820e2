SELECT CUST_STATE, count(*)::BIGINT AS CUSTOMER_COUNT FROM cardholders GROUP BY CUST_STATE
