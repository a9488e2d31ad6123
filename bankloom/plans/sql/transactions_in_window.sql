WITH current_transactions AS (
    SELECT * FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
)
SELECT transaction_id, account_id, date, amount, iso_currency_code, name, pending
FROM current_transactions
WHERE date BETWEEN DATE '2020-07-01' AND DATE '2025-06-30'
