WITH current_transactions AS (
    SELECT * FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
)
SELECT transaction_id, name AS description, rule_id, rule.merchant_name, rule.category_id
FROM current_transactions AS unnamed
LEFT JOIN merchant_rules AS rule ON pattern != '' AND contains(lower(name), lower(pattern))
WHERE unnamed.merchant_name IS NULL AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY priority NULLS LAST, length(pattern) DESC, rule_id) = 1
