SELECT m.SSN, m.SEQ, m.FIELD,
       CASE WHEN m.COLUMN_NAME IS NULL THEN 'unknown_field'
            WHEN NOT m.VALID THEN 'bad_value'
            WHEN NOT EXISTS (SELECT 1 FROM cardholders c WHERE c.SSN = m.SSN) THEN 'unknown_ssn'
            WHEN EXISTS (SELECT 1 FROM edits_matched o WHERE o.VALID AND o.SSN = m.SSN
                         AND o.COLUMN_NAME = m.COLUMN_NAME AND o.SEQ > m.SEQ) THEN 'superseded'
            ELSE 'applied' END AS OUTCOME
FROM edits_matched m
