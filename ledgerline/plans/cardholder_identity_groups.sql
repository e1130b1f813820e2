WITH RECURSIVE links AS (
    SELECT DISTINCT a.SSN AS A, b.SSN AS B
    FROM cardholders a JOIN cardholders b ON a.CREDIT_CARD_NO = b.CREDIT_CARD_NO
),
reach(S, T) AS (
    SELECT DISTINCT SSN, SSN FROM cardholders
    UNION
    SELECT r.S, l.B FROM reach r JOIN links l ON r.T = l.A
),
groups AS (SELECT S AS SSN, min(T) AS GROUP_ID FROM reach GROUP BY S),
sizes AS (
    SELECT g.GROUP_ID, count(DISTINCT g.SSN)::BIGINT AS GROUP_SSNS,
           count(DISTINCT c.CREDIT_CARD_NO)::BIGINT AS GROUP_CARDS
    FROM groups g LEFT JOIN cardholders c ON c.SSN = g.SSN
    GROUP BY g.GROUP_ID
)
SELECT g.SSN, g.GROUP_ID, s.GROUP_SSNS, s.GROUP_CARDS
FROM groups g JOIN sizes s USING (GROUP_ID)
