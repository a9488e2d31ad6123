WITH matches AS (
    SELECT payeee, rule_id, merchant_name, category_id,
           row_number() OVER (PARTITION BY payeee ORDER BY priority NULLS LAST, length(pattern) DESC, rule_id) AS place
    FROM (SELECT DISTINCT payeee FROM card_statements)
    JOIN merchant_rules ON pattern != '' AND contains(lower(payeee), lower(pattern))
)
SELECT transaction_id::VARCHAR AS id, payeee AS description, abs(line.amount) AS amount, 'CAD' AS iso_currency_code,
       IF(line.amount < 0, 'OUTFLOW', 'INFLOW') AS direction, rule_id, merchant_name, category_id
FROM card_statements AS line LEFT JOIN (SELECT * FROM matches WHERE place = 1) USING (payeee)
WHERE transaction_id IS NOT NULL AND payeee IS NOT NULL AND amount IS NOT NULL
