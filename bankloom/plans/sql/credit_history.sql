WITH versions AS (
    SELECT *, lead(fetch_id) OVER (PARTITION BY account_id ORDER BY fetched_at, fetch_id, row_pos) AS displaced_by
    FROM (SELECT DISTINCT * FROM fetched_credit WHERE account_id IS NOT NULL)
)
SELECT fetch_id AS source_fetch_id, row_pos,
       account_id, is_overdue, last_payment_amount, last_payment_date, last_statement_issue_date,
       last_statement_balance, minimum_payment_amount, next_payment_due_date, displaced_by AS file_import_id
FROM versions
WHERE displaced_by IS NOT NULL
