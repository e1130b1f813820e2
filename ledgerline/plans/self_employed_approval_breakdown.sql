WITH r AS (SELECT count(*) FILTER (WHERE Application_Status = 'Y')::BIGINT AS A, count(*)::BIGINT AS T
           FROM loan_apps WHERE Self_Employed = 'Yes')
SELECT 'Approved' AS Status, A AS "Count" FROM r
UNION ALL
SELECT 'Not Approved' AS Status, T - A AS "Count" FROM r
