WITH items AS (
    SELECT fetch_id, fetched_at, asset_report_id,
           unnest(report_items) AS item, generate_subscripts(report_items, 1) AS item_pos
    FROM asset_reports
), accounts AS (
    SELECT * EXCLUDE (item), item.item_id,
           unnest(item.accounts) AS account, generate_subscripts(item.accounts, 1) AS account_pos
    FROM items
), first_accounts AS (
    SELECT * FROM accounts
    WHERE account.account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account.account_id ORDER BY fetched_at, fetch_id, item_pos, account_pos) = 1
)
SELECT account.account_id, item_id, asset_report_id, fetch_id AS file_import_id,
       account.name, account.official_name, account.mask, account.type, account.subtype, account.days_available,
       account.balances.available AS available_balance, account.balances.current AS current_balance,
       account.balances."limit" AS balance_limit, account.balances.margin_loan_amount,
       account.balances.iso_currency_code, account.balances.unofficial_currency_code
FROM first_accounts
