SELECT token_id, access_token, bank_name, bank_id
FROM bank_logins
WHERE access_token != '' AND contains(strip_accents(lower(bank_name)), 'credit')
