WITH descriptions AS (
    SELECT trim(regexp_replace(regexp_replace(lower(payeee), '[0-9]', '', 'g'), ' +', ' ', 'g'), ' ') AS description
    FROM card_statements
    WHERE description != ''
)
SELECT description, count(*) AS approx_count
FROM descriptions
GROUP BY description
HAVING count(*) >= 0.002 * (SELECT count(*) FROM descriptions)
