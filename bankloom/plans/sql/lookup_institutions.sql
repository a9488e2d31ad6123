SELECT token_id, bank_id, bank_name, name AS institution_name,
       CASE WHEN bank_id IS NULL THEN 'no_id'
            WHEN institution_id IS NOT NULL THEN 'found'
            WHEN bank_id IN (SELECT institution_id FROM institutions) THEN 'other_country'
            ELSE 'unknown' END AS status
FROM bank_logins LEFT JOIN institutions ON institution_id = bank_id AND country_code = 'CA'
