SELECT token_id, fetch_id, fetched_at,
       'transactions_' || coalesce(bank_name, 'unknown') || strftime(fetched_at, '_%Y%m%d%H%M%S.json') AS snapshot_name,
       count(*) AS n_records,
       arg_min(transaction_id, row_pos) AS first_transaction_id,
       arg_max(transaction_id, row_pos) AS last_transaction_id,
       sum(amount)::DECIMAL(20, 2) AS total_amount,
       count(*) - count(amount) AS n_null_amounts,
       max(datetime) AS latest_datetime,
       coalesce(sum(len(counterparties)), 0)::BIGINT AS n_counterparties
FROM (SELECT DISTINCT * FROM fetched_transactions) LEFT JOIN bank_logins USING (token_id)
GROUP BY ALL
