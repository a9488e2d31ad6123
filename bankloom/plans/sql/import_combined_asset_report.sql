WITH listed AS (
    SELECT fetched_at, fetch_id, unnest(report_items) AS item, generate_subscripts(report_items, 1) AS item_pos
    FROM asset_reports
), entries AS (
    SELECT fetch_id, item_pos, unnest(item.accounts) AS account, generate_subscripts(item.accounts, 1) AS account_pos
    FROM listed
), postings AS (
    SELECT fetch_id, item_pos, account_pos, unnest(account.transactions) AS posting,
           generate_subscripts(account.transactions, 1) AS posting_pos
    FROM entries
), days AS (
    SELECT fetch_id, item_pos, account.account_id, unnest(account.historical_balances) AS balance FROM entries
), faulty AS (
    SELECT fetch_id, item_pos FROM listed
    WHERE item.item_id IS NULL OR item.date_last_updated IS NULL OR item.accounts IS NULL
       OR length(item.item_id) > 50 OR length(item.institution_name) > 100 OR length(item.institution_id) > 50
    UNION
    SELECT fetch_id, item_pos FROM entries
    WHERE account.account_id IS NULL OR account.days_available IS NULL OR account.balances IS NULL
       OR account.transactions IS NULL OR account.historical_balances IS NULL
       OR greatest(length(account.account_id), length(account.name), length(account.type), length(account.subtype)) > 50
       OR length(account.official_name) > 100 OR length(account.mask) > 10
       OR greatest(length(account.balances.iso_currency_code), length(account.balances.unofficial_currency_code)) > 10
    UNION
    SELECT fetch_id, item_pos FROM postings
    WHERE posting.transaction_id IS NULL OR greatest(length(posting.transaction_id), length(posting.account_id)) > 50
       OR length(posting.original_description) > 255
       OR greatest(length(posting.iso_currency_code), length(posting.unofficial_currency_code)) > 10
    UNION
    SELECT fetch_id, item_pos FROM days
    WHERE balance IS NULL OR greatest(length(balance.iso_currency_code), length(balance.unofficial_currency_code)) > 10
), items AS (
    SELECT fetch_id, item_pos, item.item_id, item.institution_name
    FROM listed ANTI JOIN faulty USING (fetch_id, item_pos)
    QUALIFY row_number() OVER (PARTITION BY item.item_id ORDER BY fetched_at DESC, fetch_id DESC, item_pos DESC) = 1
), accounts AS (
    SELECT account.account_id, item_id, institution_name, account.balances.current AS current_balance
    FROM entries JOIN items USING (fetch_id, item_pos)
    QUALIFY row_number() OVER (PARTITION BY account.account_id ORDER BY item_id, account_pos) = 1
), activity AS (
    SELECT account_id, count(*) AS n_transactions, CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount
    FROM (
        SELECT posting.account_id, posting.amount FROM postings JOIN items USING (fetch_id, item_pos)
        QUALIFY row_number() OVER (PARTITION BY posting.transaction_id ORDER BY item_id, account_pos, posting_pos) = 1
    )
    GROUP BY account_id
), history AS (
    SELECT account_id, count(*) AS n_balances, CAST(sum(balance.current) AS DECIMAL(20, 2)) AS balance_total,
           min(balance.date) AS first_date, max(balance.date) AS last_date
    FROM days JOIN items USING (fetch_id, item_pos)
    GROUP BY account_id
)
SELECT account_id, item_id, institution_name, current_balance, coalesce(n_transactions, 0) AS n_transactions,
       total_amount, coalesce(n_balances, 0) AS n_balances, balance_total, first_date, last_date
FROM accounts LEFT JOIN activity USING (account_id) LEFT JOIN history USING (account_id)
