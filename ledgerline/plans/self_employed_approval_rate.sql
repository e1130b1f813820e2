SELECT A AS APPROVED, T AS TOTAL, CASE WHEN T = 0 THEN 0.0 ELSE ((20000 * A + T) // (2 * T)) / 100.0 END AS APPROVAL_RATE
FROM (SELECT count(*) FILTER (WHERE Application_Status = 'Y')::BIGINT AS A, count(*)::BIGINT AS T
      FROM loan_apps WHERE Self_Employed = 'Yes')
