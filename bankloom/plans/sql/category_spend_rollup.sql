WITH current_transactions AS (
    SELECT * FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
), categories AS (
    SELECT * FROM fetched_categories
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
), purchases AS (
    SELECT iso_currency_code, account_id, amount, hierarchy, unnest([0, 1, 2, 3]) AS depth
    FROM current_transactions LEFT JOIN categories USING (category_id)
    WHERE NOT pending AND amount > 0
)
SELECT iso_currency_code, depth,
       IF(depth >= 1, coalesce(hierarchy[1], '(none)'), NULL) AS level1,
       IF(depth >= 2, coalesce(hierarchy[2], '(none)'), NULL) AS level2,
       IF(depth >= 3, coalesce(hierarchy[3], '(none)'), NULL) AS level3,
       count(*) AS n_transactions, count(DISTINCT account_id) AS n_accounts, sum(amount)::DECIMAL(20, 2) AS spend
FROM purchases
GROUP BY ALL
