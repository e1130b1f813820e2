SELECT * FROM billing_run
WHERE CUST_CC_NO = '4299000000000017' AND PERIOD_START = DATE '2018-11-01'
