WITH RECURSIVE keyed AS (
    SELECT SSN, 'phone:' || CUST_PHONE AS K FROM clean_customers
    WHERE regexp_full_match(CUST_PHONE, '\([0-9]{3}\)[0-9]{3}-[0-9]{4}')
    UNION
    SELECT SSN, 'email:' || lower(trim(CUST_EMAIL, ' ')) AS K FROM clean_customers
    WHERE CUST_EMAIL IS NOT NULL AND trim(CUST_EMAIL, ' ') <> ''
),
links AS (SELECT DISTINCT a.SSN AS A, b.SSN AS B FROM keyed a JOIN keyed b ON a.K = b.K),
reach(S, T) AS (
    SELECT DISTINCT SSN, SSN FROM clean_customers
    UNION
    SELECT r.S, l.B FROM reach r JOIN links l ON r.T = l.A
),
groups AS (SELECT S AS SSN, min(T) AS GROUP_ID FROM reach GROUP BY S)
SELECT g.SSN, g.GROUP_ID, count(*) OVER (PARTITION BY g.GROUP_ID)::BIGINT AS GROUP_SIZE
FROM groups g
