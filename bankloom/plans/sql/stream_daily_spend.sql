WITH current_transactions AS (
    SELECT * FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
)
SELECT date, iso_currency_code, personal_finance_category."primary" AS primary_category,
       count(*) AS n_transactions, sum(amount)::DECIMAL(20, 2) AS spend
FROM current_transactions
WHERE NOT pending AND date IS NOT NULL AND amount > 0
GROUP BY ALL
