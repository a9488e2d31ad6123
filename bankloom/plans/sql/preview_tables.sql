WITH items AS (
    SELECT fetch_id, fetched_at, asset_report_id,
           unnest(report_items) AS item, generate_subscripts(report_items, 1) AS item_pos
    FROM asset_reports
), accounts AS (
    SELECT * EXCLUDE (item), item.item_id,
           unnest(item.accounts) AS account, generate_subscripts(item.accounts, 1) AS account_pos
    FROM items
), nested_transactions AS (
    SELECT * EXCLUDE (account), account.account_id AS parent_id,
           unnest(account.transactions) AS entry, generate_subscripts(account.transactions, 1) AS entry_pos
    FROM accounts
), keys (table_name, n_shown, row_key) AS (
    SELECT 'transactions', 5, transaction_id FROM fetched_transactions
    UNION SELECT 'asset_report', 1, asset_report_id FROM asset_reports
    UNION SELECT 'asset_account', 2, account.account_id FROM accounts
    UNION SELECT 'asset_transaction', 3, entry.transaction_id FROM nested_transactions
    UNION SELECT 'inflow_streams', 3, stream_id FROM fetched_series WHERE direction = 'INFLOW'
    UNION SELECT 'outflow_streams', 3, stream_id FROM fetched_series WHERE direction = 'OUTFLOW'
)
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY row_key)::INT AS row_no, row_key,
       count(*) OVER (PARTITION BY table_name) AS n_rows
FROM keys
WHERE row_key IS NOT NULL
QUALIFY row_no <= n_shown
