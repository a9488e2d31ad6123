WITH linked AS (
    SELECT fetched_accounts.*, bank_name FROM fetched_accounts JOIN bank_logins USING (token_id) WHERE access_token != ''
), accepted AS (
    SELECT * FROM linked
    WHERE fetch_id NOT IN (
        SELECT fetch_id FROM linked
        WHERE balances IS NULL
           OR greatest(length(account_id), length(name), length(official_name)) > 255
           OR greatest(length(type), length(subtype)) > 50
           OR greatest(length(mask), length(balances.unofficial_currency_code)) > 10
           OR length(balances.iso_currency_code) > 3
    )
)
SELECT account_id, bank_name, balances.available AS available_balance, balances.current AS current_balance,
       balances."limit" AS balance_limit, balances.iso_currency_code, balances.unofficial_currency_code, mask,
       coalesce(name, '') AS name, coalesce(official_name, '') AS official_name,
       coalesce(type, '') AS type, coalesce(subtype, '') AS subtype,
       min(fetched_at) OVER (PARTITION BY account_id) AS created_at, fetched_at AS updated_at
FROM accepted
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
