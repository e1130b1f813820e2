SELECT FETCH_ID, STATUS_CODE, OUTCOME,
       CAST(CASE WHEN OUTCOME = 'ok' THEN len(ELEMS) ELSE 0 END AS BIGINT) AS RECORDS
FROM feed_outcomes
