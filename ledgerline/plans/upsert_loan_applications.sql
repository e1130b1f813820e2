SELECT Application_ID, Application_Status, Credit_History, Dependents, Education, Gender, Income,
       Married, Property_Area, Self_Employed, FETCH_ID AS SOURCE_FETCH_ID
FROM (SELECT *, row_number() OVER (PARTITION BY Application_ID
                                   ORDER BY FETCHED_AT DESC, FETCH_ID DESC, POSITION DESC) AS rn
      FROM feed_records WHERE Application_ID IS NOT NULL)
WHERE rn = 1
