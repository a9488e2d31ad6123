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
)
SELECT entry.transaction_id, entry.account_id, entry.amount, entry.iso_currency_code, entry.unofficial_currency_code,
       entry.original_description, entry.date, entry.pending, asset_report_id
FROM first_transactions
