WITH searches AS (
    SELECT *, trim(lower(bank_name), ' ') AS wanted FROM bank_logins
), directory AS (
    SELECT *, trim(lower(name), ' ') AS listed FROM institutions WHERE country_code = 'CA'
)
SELECT token_id, bank_name, institution_id, name AS institution_name,
       CASE WHEN listed = wanted THEN 'exact'
            WHEN starts_with(listed, wanted) THEN 'prefix'
            WHEN listed IS NOT NULL THEN 'substring' END AS match_type,
       count(institution_id) OVER (PARTITION BY token_id) AS n_matches
FROM searches LEFT JOIN directory ON wanted != '' AND contains(listed, wanted)
QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY match_type, length(listed), institution_id) = 1
