WITH last_fetches AS (
    SELECT token_id, bank_name,
           (SELECT max(fetched_at) FROM fetched_accounts WHERE token_id = login.token_id AND received_at < DATE '2025-07-01')
               AS last_accounts_at,
           (SELECT max(fetched_at) FROM fetched_transactions WHERE token_id = login.token_id AND received_at < DATE '2025-07-01')
               AS last_transactions_at,
           (SELECT max(fetched_at) FROM fetched_credit WHERE token_id = login.token_id AND received_at < DATE '2025-07-01')
               AS last_credit_at,
           (SELECT max(fetched_at) FROM fetched_series WHERE token_id = login.token_id AND received_at < DATE '2025-07-01')
               AS last_series_at
    FROM bank_logins AS login
)
SELECT *, (DATE '2025-06-30' - last_transactions_at::DATE)::INT AS days_behind,
       days_behind IS NULL OR days_behind > 30 AS is_stale
FROM last_fetches
