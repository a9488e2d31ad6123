WITH current_transactions AS (
    SELECT * FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
), months AS (
    SELECT account_id, iso_currency_code, date_trunc('month', date)::DATE AS month, count(*) AS n_transactions,
           coalesce(sum(-amount) FILTER (amount < 0), 0)::DECIMAL(20, 2) AS money_in,
           coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(20, 2) AS money_out
    FROM current_transactions
    WHERE NOT pending AND date IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT *, (money_in - money_out)::DECIMAL(20, 2) AS net_flow,
       sum(money_in - money_out) OVER (PARTITION BY account_id, iso_currency_code ORDER BY month)::DECIMAL(20, 2)
           AS running_net
FROM months
