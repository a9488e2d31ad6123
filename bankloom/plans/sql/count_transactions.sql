WITH current_transactions AS (
    SELECT * FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
)
SELECT 'Number of Transactions' AS metric, count(*) AS count FROM current_transactions
UNION ALL
SELECT 'Number of Accounts', count(DISTINCT account_id) FROM current_transactions
