SELECT c.SSN, c.CREDIT_CARD_NO, c.LAST_UPDATED, REASONS FROM (
    SELECT d.*, list_filter([
        CASE WHEN length(PHONE_DIGITS) NOT IN (7, 10) THEN 'bad_phone' END,
        CASE WHEN NOT coalesce(regexp_full_match(CUST_ZIP, '[0-9]{5}'), false) THEN 'bad_zip' END,
        CASE WHEN CREDIT_CARD_NO IS NULL THEN 'no_card' END,
        CASE WHEN FIRST_NAME IS NULL OR trim(FIRST_NAME, ' ') = '' OR LAST_NAME IS NULL
                  OR trim(LAST_NAME, ' ') = '' THEN 'no_name' END], lambda x: x IS NOT NULL) AS REASONS
    FROM customers_digits d) c
WHERE len(REASONS) > 0
