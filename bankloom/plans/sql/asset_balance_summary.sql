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
), days AS (
    SELECT parent_id AS account_id, entry.date, count(DISTINCT entry.current) AS n_values,
           last(entry.current ORDER BY fetched_at, fetch_id, item_pos, account_pos, entry_pos) AS balance
    FROM nested_balances
    WHERE parent_id IS NOT NULL AND entry.date IS NOT NULL AND entry.current IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, date_trunc('month', date)::DATE AS month, count(*) AS n_days,
       -- The mean in whole cents, because dividing decimals would give a double.
       (sign(sum(balance)) * ((abs(sum(balance)) * 200 + count(*))::HUGEINT // (2 * count(*))) * 0.01)::DECIMAL(10, 2)
           AS average_balance,
       min(balance) AS lowest_balance, arg_max(balance, date) AS closing_balance,
       count(*) FILTER (balance < 0) AS n_negative_days, count(*) FILTER (n_values > 1) AS n_disputed_days
FROM days
GROUP BY ALL
