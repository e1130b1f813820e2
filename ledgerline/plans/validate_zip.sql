SELECT REQUEST_ID, ZIP_TEXT, coalesce(regexp_full_match(trim(ZIP_TEXT, ' '), '[0-9]{5}'), false) AS ZIP_VALID
FROM account_requests
