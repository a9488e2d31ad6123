WITH month_ends AS (
    SELECT last_day(make_date(2025, month, 1)) AS month_end FROM range(1, 7) AS months(month)
), known AS (
    SELECT * FROM fetched_transactions JOIN month_ends ON received_at::DATE <= month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
)
SELECT month_end AS as_of, account_id, count(*) AS n_transactions, count(*) FILTER (pending) AS n_pending,
       sum(amount)::DECIMAL(20, 2) AS total_amount, max(date) AS latest_date
FROM known
GROUP BY ALL
