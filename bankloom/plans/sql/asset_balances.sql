WITH items AS (
    SELECT fetch_id, fetched_at, asset_report_id,
           unnest(report_items) AS item, generate_subscripts(report_items, 1) AS item_pos
    FROM asset_reports
), accounts AS (
    SELECT * EXCLUDE (item), item.item_id,
           unnest(item.accounts) AS account, generate_subscripts(item.accounts, 1) AS account_pos
    FROM items
), nested_balances AS (
    SELECT * EXCLUDE (account), account.account_id AS parent_id,
           unnest(account.historical_balances) AS entry, generate_subscripts(account.historical_balances, 1) AS entry_pos
    FROM accounts
)
SELECT fetch_id, asset_report_id, parent_id AS account_id, entry.date, entry.current AS balance,
       entry.iso_currency_code, entry.unofficial_currency_code
FROM nested_balances
WHERE entry IS NOT NULL
