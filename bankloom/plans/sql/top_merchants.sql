WITH current_transactions AS (
    SELECT * FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
), merchants AS (
    SELECT account_id, iso_currency_code, trim(lower(coalesce(merchant_name, name)), ' ') AS merchant_key,
           sum(amount)::DECIMAL(20, 2) AS spend, count(*) AS n_transactions
    FROM current_transactions
    WHERE NOT pending AND amount > 0
    GROUP BY ALL
), shares AS (
    SELECT *, spend / sum(spend) OVER (PARTITION BY account_id, iso_currency_code) AS share FROM merchants
)
SELECT account_id, iso_currency_code,
       row_number() OVER (PARTITION BY account_id, iso_currency_code ORDER BY spend DESC, merchant_key)::INT AS spend_rank,
       merchant_key, spend, n_transactions, share
FROM shares
WHERE merchant_key != ''
QUALIFY spend_rank <= 5
