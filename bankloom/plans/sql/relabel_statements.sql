WITH lines AS (
    SELECT * FROM card_statements WHERE transaction_id IS NOT NULL AND payeee IS NOT NULL AND amount IS NOT NULL
), matches AS (
    SELECT payeee, rule_id, merchant_name, category_id,
           row_number() OVER (PARTITION BY payeee ORDER BY priority NULLS LAST, length(pattern) DESC, rule_id) AS place
    FROM (SELECT DISTINCT payeee FROM lines)
    JOIN merchant_rules ON pattern != '' AND contains(lower(payeee), lower(pattern))
), earlier AS (
    SELECT * FROM matches WHERE merchant_name IS NOT NULL QUALIFY place = min(place) OVER (PARTITION BY payeee)
), later AS (
    SELECT * FROM matches WHERE category_id IS NOT NULL QUALIFY place = min(place) OVER (PARTITION BY payeee)
)
SELECT CAST(transaction_id AS VARCHAR) AS id, payeee AS description, abs(lines.amount) AS amount,
       IF(lines.amount < 0, 'OUTFLOW', 'INFLOW') AS direction,
       earlier.rule_id AS old_rule_id, earlier.merchant_name AS old_merchant_name,
       earlier.category_id AS old_category_id, later.rule_id, later.merchant_name, later.category_id,
       CASE WHEN later.rule_id IS NOT DISTINCT FROM earlier.rule_id THEN 'same'
            WHEN earlier.rule_id IS NULL THEN 'gained'
            WHEN later.rule_id IS NULL THEN 'lost'
            ELSE 'changed' END AS change
FROM lines LEFT JOIN earlier USING (payeee) LEFT JOIN later USING (payeee)
