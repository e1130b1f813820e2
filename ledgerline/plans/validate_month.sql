SELECT REQUEST_ID, MONTH_TEXT, V IS NOT NULL AS MONTH_VALID, V AS MONTH FROM (
    SELECT *, CASE WHEN regexp_full_match(trim(MONTH_TEXT, ' '), '[0-9]+')
                        AND TRY_CAST(trim(MONTH_TEXT, ' ') AS INTEGER) BETWEEN 1 AND 12
                   THEN TRY_CAST(trim(MONTH_TEXT, ' ') AS INTEGER) END AS V
    FROM account_requests)
