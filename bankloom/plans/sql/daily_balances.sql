WITH current_transactions AS (
    SELECT * FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
), anchors AS (
    SELECT * FROM fetched_accounts
    WHERE balances.current IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
), days AS (
    SELECT account_id, type, balances.current AS anchor, fetched_at::DATE - unnest(range(731))::INT AS date FROM anchors
), flows AS (
    SELECT account_id, date, sum(amount) AS amount FROM current_transactions WHERE NOT pending GROUP BY ALL
)
SELECT account_id, date,
       (anchor + IF(type IN ('credit', 'loan'), -1, 1) * coalesce(sum(amount) OVER later, 0))::DECIMAL(25, 2) AS balance
FROM days LEFT JOIN flows USING (account_id, date)
WINDOW later AS (PARTITION BY account_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
