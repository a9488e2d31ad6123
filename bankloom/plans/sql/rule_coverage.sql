WITH matches AS (
    SELECT payeee, rule_id, merchant_name, category_id,
           row_number() OVER (PARTITION BY payeee ORDER BY priority NULLS LAST, length(pattern) DESC, rule_id) AS place
    FROM (SELECT DISTINCT payeee FROM card_statements)
    JOIN merchant_rules ON pattern != '' AND contains(lower(payeee), lower(pattern))
), usage AS (
    SELECT rule_id, count(place) AS n_matched, count(*) FILTER (place = 1) AS n_won
    FROM merchant_rules LEFT JOIN (SELECT * FROM matches JOIN card_statements USING (payeee)) USING (rule_id)
    GROUP BY rule_id
)
SELECT rule_id, CASE WHEN n_won > 0 THEN 'active' WHEN n_matched > 0 THEN 'shadowed' ELSE 'unused' END AS status,
       n_matched, n_won
FROM usage
UNION ALL
SELECT NULL, 'unmatched', 0, count(payeee) FROM card_statements ANTI JOIN matches USING (payeee)
