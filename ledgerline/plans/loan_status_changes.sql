SELECT Application_ID, FETCH_ID, POSITION, PREVIOUS_STATUS, NEW_STATUS FROM (
    SELECT Application_ID, FETCH_ID, POSITION, Application_Status AS NEW_STATUS,
           lag(Application_Status) OVER w AS PREVIOUS_STATUS, row_number() OVER w AS n
    FROM feed_records WHERE Application_ID IS NOT NULL
    WINDOW w AS (PARTITION BY Application_ID ORDER BY FETCHED_AT, FETCH_ID, POSITION))
WHERE n > 1 AND PREVIOUS_STATUS IS DISTINCT FROM NEW_STATUS
