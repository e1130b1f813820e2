SELECT r.REQUEST_ID, b.*
FROM validated_requests r
JOIN billing_run b ON b.CUST_CC_NO = r.CARD AND b.PERIOD_START = make_date(r."YEAR", r."MONTH", 1)
WHERE r.IS_VALID AND r.OPERATION = 'statement'
