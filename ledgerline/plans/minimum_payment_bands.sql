SELECT PERIOD_START, count(*)::BIGINT AS STATEMENTS,
       count(*) FILTER (WHERE MIN_PAYMENT = 0)::BIGINT AS ZERO_DUE,
       count(*) FILTER (WHERE MIN_PAYMENT = 25)::BIGINT AS FLOOR_DUE,
       count(*) FILTER (WHERE MIN_PAYMENT > 25)::BIGINT AS ABOVE_FLOOR,
       CAST(sum(NEW_BALANCE) AS DECIMAL(18, 2)) AS TOTAL_NEW_BALANCE
FROM billing_run GROUP BY PERIOD_START
