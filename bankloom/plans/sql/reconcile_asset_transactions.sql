WITH current_transactions AS (
    SELECT * FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
), items AS (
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
SELECT entry.transaction_id, asset_report_id, entry.amount AS report_amount, feed.amount AS feed_amount,
       CASE WHEN feed.transaction_id IS NULL THEN 'not_in_feed'
            WHEN entry.amount IS DISTINCT FROM feed.amount THEN 'amount_differs'
            WHEN entry.date IS DISTINCT FROM feed.date THEN 'date_differs'
            WHEN entry.account_id IS DISTINCT FROM feed.account_id THEN 'account_differs'
            ELSE 'agrees' END AS status
FROM first_transactions LEFT JOIN current_transactions AS feed ON feed.transaction_id = entry.transaction_id
