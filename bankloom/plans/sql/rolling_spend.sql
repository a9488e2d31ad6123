WITH current_transactions AS (
    SELECT * FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
)
SELECT DISTINCT account_id, iso_currency_code, date,
       sum(amount) OVER (PARTITION BY account_id, iso_currency_code, date)::DECIMAL(20, 2) AS day_spend,
       sum(amount) OVER last_7::DECIMAL(20, 2) AS spend_7d,
       sum(amount) OVER last_30::DECIMAL(20, 2) AS spend_30d,
       count(*) OVER last_30 AS n_30d,
       max(amount) OVER last_30 AS largest_30d
FROM current_transactions
WHERE NOT pending AND date IS NOT NULL AND amount > 0
WINDOW last_7 AS (PARTITION BY account_id, iso_currency_code ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY account_id, iso_currency_code ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
