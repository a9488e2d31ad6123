WITH batched AS (
    SELECT *, (row_number() OVER (ORDER BY transaction_id, payeee, amount) - 1) // 100 AS batch_no,
           length(payeee) NOT BETWEEN 1 AND 255 AS is_bad
    FROM card_statements
    WHERE transaction_id IS NOT NULL AND payeee IS NOT NULL AND amount IS NOT NULL
), winners AS (
    SELECT payeee, rule_id, merchant_name, category_id
    FROM (SELECT DISTINCT payeee FROM batched WHERE NOT is_bad)
    JOIN merchant_rules ON pattern != '' AND contains(lower(payeee), lower(pattern))
    QUALIFY row_number() OVER (PARTITION BY payeee ORDER BY priority NULLS LAST, length(pattern) DESC, rule_id) = 1
)
SELECT transaction_id, payeee AS description, abs(line.amount) AS amount,
       IF(line.amount < 0, 'OUTFLOW', 'INFLOW') AS direction, batch_no,
       CASE WHEN is_bad THEN 'failed'
            WHEN bool_or(is_bad) OVER (PARTITION BY batch_no) THEN 'recovered'
            ELSE 'enriched' END AS status,
       rule_id, merchant_name, category_id
FROM batched AS line LEFT JOIN winners USING (payeee)
