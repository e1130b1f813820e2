-- Shared definitions (DuckDB dialect) over the raw tables: the cleaned
-- customers, transactions and branches, each card's holder, and the
-- billing run. Reference SQL files that use them are composed after it.
WITH customers_digits AS (
    SELECT *, regexp_replace(coalesce(CUST_PHONE, ''), '[^0-9]', '', 'g') AS PHONE_DIGITS
    FROM cardholders
),
clean_customers AS (
    SELECT SSN, CREDIT_CARD_NO,
           array_to_string(list_transform(string_split(lower(trim(FIRST_NAME, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS FIRST_NAME,
           lower(trim(MIDDLE_NAME, ' ')) AS MIDDLE_NAME,
           array_to_string(list_transform(string_split(lower(trim(LAST_NAME, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS LAST_NAME,
           CUST_CITY, CUST_STATE, CUST_COUNTRY, CUST_ZIP, CUST_EMAIL, LAST_UPDATED,
           trim(STREET_NAME, ' ') || ', Apt# ' || trim(APT_NO, ' ') AS FULL_STREET_ADDRESS,
           CASE WHEN length(PHONE_DIGITS) = 10
                THEN '(' || PHONE_DIGITS[1:3] || ')' || PHONE_DIGITS[4:6] || '-' || PHONE_DIGITS[7:10]
                WHEN length(PHONE_DIGITS) = 7
                THEN '(XXX)' || PHONE_DIGITS[1:3] || '-' || PHONE_DIGITS[4:7]
                ELSE 'INVALID' END AS CUST_PHONE
    FROM customers_digits
),
customers_updated AS (
    SELECT *, try_strptime(LAST_UPDATED, '%Y-%m-%dT%H:%M:%S.%g%z') AS UPDATED_AT
    FROM clean_customers
),
card_holder AS (
    SELECT * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (PARTITION BY CREDIT_CARD_NO
                                       ORDER BY SSN, UPDATED_AT DESC NULLS LAST,
                                                FIRST_NAME NULLS FIRST, LAST_NAME NULLS FIRST) AS rn
          FROM customers_updated WHERE CREDIT_CARD_NO IS NOT NULL)
    WHERE rn = 1
),
txns_dated AS (
    SELECT *,
           CASE WHEN "YEAR" BETWEEN 1 AND 9999 AND "MONTH" BETWEEN 1 AND 12 AND "DAY" BETWEEN 1 AND 31
                     AND "DAY" <= day(last_day(make_date("YEAR"::INT, "MONTH"::INT, 1)))
                THEN make_date("YEAR"::INT, "MONTH"::INT, "DAY"::INT) END AS TXN_DATE
    FROM card_txns
),
clean_transactions AS (
    SELECT TRANSACTION_ID, CREDIT_CARD_NO AS CUST_CC_NO, CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE,
           TRANSACTION_VALUE, RECEIVED_AT,
           CAST("YEAR" AS VARCHAR) || CASE WHEN length(CAST("MONTH" AS VARCHAR)) < 2 THEN lpad(CAST("MONTH" AS VARCHAR), 2, '0') ELSE CAST("MONTH" AS VARCHAR) END || CASE WHEN length(CAST("DAY" AS VARCHAR)) < 2 THEN lpad(CAST("DAY" AS VARCHAR), 2, '0') ELSE CAST("DAY" AS VARCHAR) END AS TIMEID,
           TXN_DATE,
           CAST(year(TXN_DATE) * 100 + month(TXN_DATE) AS INTEGER) AS TXN_MONTH
    FROM txns_dated
),
branches_digits AS (
    SELECT *, regexp_replace(coalesce(BRANCH_PHONE, ''), '[^0-9]', '', 'g') AS PHONE_DIGITS
    FROM bank_branches
),
clean_branches AS (
    SELECT BRANCH_CODE, BRANCH_NAME, BRANCH_STREET, BRANCH_CITY, BRANCH_STATE,
           CASE WHEN BRANCH_ZIP IS NULL THEN '99999'
                WHEN length(CAST(BRANCH_ZIP AS VARCHAR)) < 5 THEN lpad(CAST(BRANCH_ZIP AS VARCHAR), 5, '0')
                ELSE CAST(BRANCH_ZIP AS VARCHAR) END AS BRANCH_ZIP,
           LAST_UPDATED,
           CASE WHEN length(PHONE_DIGITS) = 10
                THEN '(' || PHONE_DIGITS[1:3] || ')' || PHONE_DIGITS[4:6] || '-' || PHONE_DIGITS[7:10]
                END AS BRANCH_PHONE
    FROM branches_digits
),
card_months AS (
    SELECT CUST_CC_NO, date_trunc('month', TXN_DATE)::DATE AS PERIOD_START,
           sum(TRANSACTION_VALUE) AS MONTH_SUM
    FROM clean_transactions
    WHERE CUST_CC_NO IS NOT NULL AND TXN_DATE IS NOT NULL
    GROUP BY ALL
),
billing_balances AS (
    SELECT m.*, h.FIRST_NAME, h.LAST_NAME,
           CAST(coalesce(sum(MONTH_SUM) OVER (PARTITION BY m.CUST_CC_NO ORDER BY PERIOD_START
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DECIMAL(18, 2)) AS PREVIOUS_BALANCE,
           CAST(coalesce(MONTH_SUM, 0) AS DECIMAL(18, 2)) AS CURRENT_CHARGES
    FROM card_months m JOIN card_holder h ON m.CUST_CC_NO = h.CREDIT_CARD_NO
),
billing_run AS (
    SELECT CUST_CC_NO, concat_ws(' ', FIRST_NAME, LAST_NAME) AS CUSTOMER_NAME, PERIOD_START,
           last_day(PERIOD_START) AS PERIOD_END, PREVIOUS_BALANCE, CURRENT_CHARGES,
           CAST(PREVIOUS_BALANCE + CURRENT_CHARGES AS DECIMAL(18, 2)) AS NEW_BALANCE,
           CAST(CASE WHEN PREVIOUS_BALANCE + CURRENT_CHARGES <= 0 THEN 0
                     ELSE greatest(round((PREVIOUS_BALANCE + CURRENT_CHARGES) * 0.05, 2), 25.00)
                END AS DECIMAL(18, 2)) AS MIN_PAYMENT,
           CAST(last_day(PERIOD_START) + INTERVAL 1 MONTH AS DATE) AS DUE_DATE
    FROM billing_balances
),
requests_typed AS (
    SELECT *,
           CASE WHEN coalesce(regexp_full_match(trim(ZIP_TEXT, ' '), '[0-9]{5}'), false) THEN trim(ZIP_TEXT, ' ') END AS T_ZIP,
           CASE WHEN coalesce(regexp_full_match(trim(CARD_TEXT, ' '), '[0-9]{16}'), false) THEN trim(CARD_TEXT, ' ') END AS T_CARD,
           CASE WHEN coalesce(regexp_full_match(trim(SSN_TEXT, ' '), '[0-9]{9}'), false) THEN CAST(trim(SSN_TEXT, ' ') AS BIGINT) END AS T_SSN,
           CASE WHEN coalesce(regexp_full_match(trim(MONTH_TEXT, ' '), '[0-9]+'), false) AND TRY_CAST(trim(MONTH_TEXT, ' ') AS INTEGER) BETWEEN 1 AND 12
                THEN TRY_CAST(trim(MONTH_TEXT, ' ') AS INTEGER) END AS T_MONTH,
           CASE WHEN coalesce(regexp_full_match(trim(YEAR_TEXT, ' '), '[0-9]+'), false) AND TRY_CAST(trim(YEAR_TEXT, ' ') AS INTEGER)
                     BETWEEN 1900 AND year(timezone('UTC', REQUESTED_AT))
                THEN TRY_CAST(trim(YEAR_TEXT, ' ') AS INTEGER) END AS T_YEAR,
           CASE WHEN coalesce(regexp_full_match(trim(START_TEXT, ' '), '[0-9]{8}'), false) THEN CAST(try_strptime(trim(START_TEXT, ' '), '%Y%m%d') AS DATE) END AS T_START,
           CASE WHEN coalesce(regexp_full_match(trim(END_TEXT, ' '), '[0-9]{8}'), false) THEN CAST(try_strptime(trim(END_TEXT, ' '), '%Y%m%d') AS DATE) END AS T_END
    FROM account_requests
),
validated_requests AS (
    SELECT REQUEST_ID, OPERATION, REASON IS NULL AS IS_VALID, REASON,
           CASE WHEN OPERATION = 'zip_month' THEN T_ZIP END AS ZIP,
           CASE WHEN OPERATION = 'statement' THEN T_CARD END AS CARD,
           CASE WHEN OPERATION IN ('lookup', 'update') THEN T_SSN END AS SSN,
           CASE WHEN OPERATION IN ('zip_month', 'statement') THEN T_YEAR END AS "YEAR",
           CASE WHEN OPERATION IN ('zip_month', 'statement') THEN T_MONTH END AS "MONTH",
           CASE WHEN OPERATION = 'range' THEN T_START END AS START_DATE,
           CASE WHEN OPERATION = 'range' THEN T_END END AS END_DATE
    FROM (SELECT *, CASE OPERATION
            WHEN 'zip_month' THEN CASE WHEN T_ZIP IS NULL THEN 'bad_zip' WHEN T_MONTH IS NULL THEN 'bad_month'
                                       WHEN T_YEAR IS NULL THEN 'bad_year' END
            WHEN 'statement' THEN CASE WHEN T_CARD IS NULL THEN 'bad_card' WHEN T_MONTH IS NULL THEN 'bad_month'
                                       WHEN T_YEAR IS NULL THEN 'bad_year' END
            WHEN 'lookup' THEN CASE WHEN T_SSN IS NULL THEN 'bad_ssn' END
            WHEN 'update' THEN CASE WHEN T_SSN IS NULL THEN 'bad_ssn' END
            WHEN 'range' THEN CASE WHEN T_START IS NULL THEN 'bad_start' WHEN T_END IS NULL THEN 'bad_end' END
            ELSE 'bad_operation' END AS REASON
          FROM requests_typed)
),
customer_columns(LOWER_NAME, COLUMN_NAME) AS (VALUES ('ssn', 'SSN'), ('credit_card_no', 'CREDIT_CARD_NO'), ('first_name', 'FIRST_NAME'), ('middle_name', 'MIDDLE_NAME'), ('last_name', 'LAST_NAME'), ('cust_city', 'CUST_CITY'), ('cust_state', 'CUST_STATE'), ('cust_country', 'CUST_COUNTRY'), ('cust_zip', 'CUST_ZIP'), ('cust_email', 'CUST_EMAIL'), ('last_updated', 'LAST_UPDATED'), ('full_street_address', 'FULL_STREET_ADDRESS'), ('cust_phone', 'CUST_PHONE')),
edits_matched AS (
    SELECT e.*, c.COLUMN_NAME,
           c.COLUMN_NAME IS NOT NULL AND (e.NEW_VALUE IS NULL OR c.COLUMN_NAME <> 'SSN'
               OR (coalesce(regexp_full_match(trim(e.NEW_VALUE, ' '), '[+-]?[0-9]+'), false)
                   AND TRY_CAST(trim(e.NEW_VALUE, ' ') AS BIGINT) IS NOT NULL)) AS VALID
    FROM account_edits e LEFT JOIN customer_columns c ON lower(trim(e.FIELD, ' ')) = c.LOWER_NAME
),
winning_edits AS (
    SELECT SSN, COLUMN_NAME, NEW_VALUE FROM (
        SELECT *, row_number() OVER (PARTITION BY SSN, COLUMN_NAME ORDER BY SEQ DESC) AS rn
        FROM edits_matched WHERE VALID)
    WHERE rn = 1
),
updated_customers AS (
    SELECT CASE WHEN EXISTS (SELECT 1 FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'SSN') THEN (SELECT TRY_CAST(trim(w.NEW_VALUE, chr(32)) AS BIGINT) FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'SSN') ELSE c.SSN END AS SSN, CASE WHEN EXISTS (SELECT 1 FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'CREDIT_CARD_NO') THEN (SELECT w.NEW_VALUE FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'CREDIT_CARD_NO') ELSE c.CREDIT_CARD_NO END AS CREDIT_CARD_NO, CASE WHEN EXISTS (SELECT 1 FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'FIRST_NAME') THEN (SELECT w.NEW_VALUE FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'FIRST_NAME') ELSE c.FIRST_NAME END AS FIRST_NAME, CASE WHEN EXISTS (SELECT 1 FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'MIDDLE_NAME') THEN (SELECT w.NEW_VALUE FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'MIDDLE_NAME') ELSE c.MIDDLE_NAME END AS MIDDLE_NAME, CASE WHEN EXISTS (SELECT 1 FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'LAST_NAME') THEN (SELECT w.NEW_VALUE FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'LAST_NAME') ELSE c.LAST_NAME END AS LAST_NAME, CASE WHEN EXISTS (SELECT 1 FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'CUST_CITY') THEN (SELECT w.NEW_VALUE FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'CUST_CITY') ELSE c.CUST_CITY END AS CUST_CITY, CASE WHEN EXISTS (SELECT 1 FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'CUST_STATE') THEN (SELECT w.NEW_VALUE FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'CUST_STATE') ELSE c.CUST_STATE END AS CUST_STATE, CASE WHEN EXISTS (SELECT 1 FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'CUST_COUNTRY') THEN (SELECT w.NEW_VALUE FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'CUST_COUNTRY') ELSE c.CUST_COUNTRY END AS CUST_COUNTRY, CASE WHEN EXISTS (SELECT 1 FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'CUST_ZIP') THEN (SELECT w.NEW_VALUE FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'CUST_ZIP') ELSE c.CUST_ZIP END AS CUST_ZIP, CASE WHEN EXISTS (SELECT 1 FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'CUST_EMAIL') THEN (SELECT w.NEW_VALUE FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'CUST_EMAIL') ELSE c.CUST_EMAIL END AS CUST_EMAIL, CASE WHEN EXISTS (SELECT 1 FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'LAST_UPDATED') THEN (SELECT w.NEW_VALUE FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'LAST_UPDATED') ELSE c.LAST_UPDATED END AS LAST_UPDATED, CASE WHEN EXISTS (SELECT 1 FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'FULL_STREET_ADDRESS') THEN (SELECT w.NEW_VALUE FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'FULL_STREET_ADDRESS') ELSE c.FULL_STREET_ADDRESS END AS FULL_STREET_ADDRESS, CASE WHEN EXISTS (SELECT 1 FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'CUST_PHONE') THEN (SELECT w.NEW_VALUE FROM winning_edits w WHERE w.SSN = c.SSN AND w.COLUMN_NAME = 'CUST_PHONE') ELSE c.CUST_PHONE END AS CUST_PHONE
    FROM clean_customers c
),
feed_checked AS (
    SELECT *, CASE WHEN STATUS_CODE = 200 AND BODY IS NOT NULL AND json_valid(BODY)
                        AND json_type(BODY) = 'ARRAY' THEN json_extract(BODY, '$[*]') END AS ELEMS
    FROM loan_feed
),
feed_outcomes AS (
    SELECT *, CASE WHEN STATUS_CODE IS NULL THEN 'no_response'
                   WHEN STATUS_CODE <> 200 THEN 'http_error'
                   WHEN ELEMS IS NULL OR NOT coalesce(list_bool_and(
                        list_transform(ELEMS, lambda e: json_type(e) = 'OBJECT')), true) THEN 'malformed'
                   ELSE 'ok' END AS OUTCOME
    FROM feed_checked
),
feed_elements AS (
    SELECT FETCH_ID, FETCHED_AT, unnest(ELEMS) AS E, CAST(generate_subscripts(ELEMS, 1) - 1 AS INTEGER) AS POSITION
    FROM feed_outcomes WHERE OUTCOME = 'ok'
),
feed_records AS (
    SELECT FETCH_ID, FETCHED_AT, POSITION,
           json_extract_string(E, '$.Application_ID') AS Application_ID,
           json_extract_string(E, '$.Application_Status') AS Application_Status,
           CASE WHEN json_type(json_extract(E, '$.Credit_History')) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                     AND CAST(json_extract(E, '$.Credit_History') AS DOUBLE)
                         = floor(CAST(json_extract(E, '$.Credit_History') AS DOUBLE))
                THEN CAST(CAST(json_extract(E, '$.Credit_History') AS DOUBLE) AS BIGINT) END AS Credit_History,
           json_extract_string(E, '$.Dependents') AS Dependents,
           json_extract_string(E, '$.Education') AS Education,
           json_extract_string(E, '$.Gender') AS Gender,
           json_extract_string(E, '$.Income') AS Income,
           json_extract_string(E, '$.Married') AS Married,
           json_extract_string(E, '$.Property_Area') AS Property_Area,
           json_extract_string(E, '$.Self_Employed') AS Self_Employed
    FROM feed_elements
)
