WITH current_transactions AS (
    SELECT * FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
)
SELECT transaction_id, account_id, date, amount,
       lag(transaction_id) OVER alike AS previous_id, (date - lag(date) OVER alike)::INT AS days_apart
FROM current_transactions
WHERE NOT pending AND date IS NOT NULL AND amount > 0 AND name IS NOT NULL
WINDOW alike AS (PARTITION BY account_id, amount, iso_currency_code, trim(lower(name), ' ') ORDER BY date, transaction_id)
QUALIFY days_apart <= 2
