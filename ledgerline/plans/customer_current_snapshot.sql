SELECT SSN, CREDIT_CARD_NO, FIRST_NAME, MIDDLE_NAME, LAST_NAME, CUST_CITY, CUST_STATE, CUST_COUNTRY, CUST_ZIP, CUST_EMAIL, LAST_UPDATED, FULL_STREET_ADDRESS, CUST_PHONE FROM (
    SELECT *, row_number() OVER (PARTITION BY SSN, CREDIT_CARD_NO
                                 ORDER BY UPDATED_AT DESC NULLS LAST, FIRST_NAME NULLS FIRST, MIDDLE_NAME NULLS FIRST, LAST_NAME NULLS FIRST, CUST_CITY NULLS FIRST, CUST_STATE NULLS FIRST, CUST_COUNTRY NULLS FIRST, CUST_ZIP NULLS FIRST, CUST_EMAIL NULLS FIRST, LAST_UPDATED NULLS FIRST, FULL_STREET_ADDRESS NULLS FIRST, CUST_PHONE NULLS FIRST) AS rn
    FROM customers_updated)
WHERE rn = 1
