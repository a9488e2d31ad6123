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
), first_transactions AS (
    SELECT * FROM nested_transactions
    WHERE entry.transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY entry.transaction_id ORDER BY fetched_at, fetch_id, item_pos, account_pos, entry_pos
    ) = 1
), nested_balances AS (
    SELECT * EXCLUDE (account), account.account_id AS parent_id,
           unnest(account.historical_balances) AS entry, generate_subscripts(account.historical_balances, 1) AS entry_pos
    FROM accounts
), headers AS (
    SELECT * EXCLUDE (report_items) FROM asset_reports
    QUALIFY row_number() OVER (PARTITION BY asset_report_id ORDER BY fetched_at, fetch_id) = 1
), first_items AS (
    SELECT * FROM items
    WHERE item.item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item.item_id ORDER BY fetched_at, fetch_id, item_pos) = 1
), first_accounts AS (
    SELECT * FROM accounts
    WHERE account.account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account.account_id ORDER BY fetched_at, fetch_id, item_pos, account_pos) = 1
), kept AS (
    SELECT asset_report_id AS id FROM headers WHERE date_generated IS NULL OR date_generated >= DATE '2025-03-01'
), orphans AS (
    SELECT * FROM nested_balances
    ANTI JOIN (SELECT account.account_id FROM first_accounts JOIN kept ON asset_report_id = id) ON account_id = parent_id
)
SELECT id AS asset_report_id,
       (SELECT count(*) FROM first_items WHERE asset_report_id = id) AS n_items,
       (SELECT count(*) FROM first_accounts WHERE asset_report_id = id) AS n_accounts,
       (SELECT count(*) FROM first_transactions WHERE asset_report_id = id) AS n_transactions,
       (SELECT count(entry) FROM nested_balances WHERE asset_report_id = id) AS n_balances,
       (SELECT count(entry) FROM orphans WHERE asset_report_id = id) AS n_orphan_balances
FROM kept
