WITH current_transactions AS (
    SELECT * FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
)
SELECT transaction_id, t.account_id, date, amount, a.fetched_at AS balance_fetched_at,
       balances.current AS current_balance, balances.available AS available_balance,
       IF(amount IS NULL OR balances.available IS NULL, NULL, amount > 0 AND amount > balances.available)
           AS exceeds_available
FROM current_transactions AS t
LEFT JOIN fetched_accounts AS a ON a.account_id = t.account_id AND a.fetched_at < date::TIMESTAMP
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY a.fetched_at DESC, a.fetch_id DESC, a.row_pos DESC) = 1
