SELECT REQUEST_ID, YEAR_TEXT, V IS NOT NULL AS YEAR_VALID, V AS "YEAR" FROM (
    SELECT *, CASE WHEN regexp_full_match(trim(YEAR_TEXT, ' '), '[0-9]+')
                        AND TRY_CAST(trim(YEAR_TEXT, ' ') AS INTEGER)
                            BETWEEN 1900 AND year(timezone('UTC', REQUESTED_AT))
                   THEN TRY_CAST(trim(YEAR_TEXT, ' ') AS INTEGER) END AS V
    FROM account_requests)
