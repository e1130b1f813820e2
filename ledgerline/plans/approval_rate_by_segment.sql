SELECT ATTRIBUTE, VALUE, T AS TOTAL, A AS APPROVED, CASE WHEN T = 0 THEN 0.0 ELSE ((20000 * A + T) // (2 * T)) / 100.0 END AS APPROVAL_RATE
FROM (SELECT ATTRIBUTE, VALUE, count(*)::BIGINT AS T,
             count(*) FILTER (WHERE Application_Status = 'Y')::BIGINT AS A
      FROM (SELECT 'Credit_History' AS ATTRIBUTE, CAST(Credit_History AS VARCHAR) AS VALUE, Application_Status FROM loan_apps
UNION ALL
SELECT 'Dependents' AS ATTRIBUTE, CAST(Dependents AS VARCHAR) AS VALUE, Application_Status FROM loan_apps
UNION ALL
SELECT 'Education' AS ATTRIBUTE, CAST(Education AS VARCHAR) AS VALUE, Application_Status FROM loan_apps
UNION ALL
SELECT 'Gender' AS ATTRIBUTE, CAST(Gender AS VARCHAR) AS VALUE, Application_Status FROM loan_apps
UNION ALL
SELECT 'Income' AS ATTRIBUTE, CAST(Income AS VARCHAR) AS VALUE, Application_Status FROM loan_apps
UNION ALL
SELECT 'Married' AS ATTRIBUTE, CAST(Married AS VARCHAR) AS VALUE, Application_Status FROM loan_apps
UNION ALL
SELECT 'Property_Area' AS ATTRIBUTE, CAST(Property_Area AS VARCHAR) AS VALUE, Application_Status FROM loan_apps
UNION ALL
SELECT 'Self_Employed' AS ATTRIBUTE, CAST(Self_Employed AS VARCHAR) AS VALUE, Application_Status FROM loan_apps)
      GROUP BY ATTRIBUTE, VALUE)
