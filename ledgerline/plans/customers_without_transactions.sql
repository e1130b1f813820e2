SELECT DISTINCT SSN, CREDIT_CARD_NO FROM cardholders c
WHERE CREDIT_CARD_NO IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM card_txns t WHERE t.CREDIT_CARD_NO = c.CREDIT_CARD_NO)
