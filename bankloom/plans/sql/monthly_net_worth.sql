WITH month_ends AS (
    SELECT last_day(make_date(2025, month, 1)) AS month_end FROM range(1, 7) AS months(month)
), known AS (
    SELECT * FROM fetched_accounts JOIN month_ends ON fetched_at::DATE <= month_end
    WHERE balances.current IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month_end, account_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
), totals AS (
    SELECT month_end, token_id, balances.iso_currency_code, count(*) AS n_accounts,
           sum(IF(type IN ('credit', 'loan'), 0, balances.current))::DECIMAL(25, 2) AS assets,
           sum(IF(type IN ('credit', 'loan'), balances.current, 0))::DECIMAL(25, 2) AS debts
    FROM known GROUP BY ALL
)
SELECT *, (assets - debts)::DECIMAL(25, 2) AS net_worth FROM totals
