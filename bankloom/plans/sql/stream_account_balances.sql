SELECT account_id, token_id, balances.current AS current_balance, balances.available AS available_balance,
       min(fetched_at) OVER account AS created_at, fetched_at AS updated_at,
       min(balances.current) OVER account AS lowest_balance, max(balances.current) OVER account AS highest_balance
FROM fetched_accounts
WINDOW account AS (PARTITION BY account_id)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
