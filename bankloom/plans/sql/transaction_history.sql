WITH versions AS (
    SELECT *, lead(fetch_id) OVER (PARTITION BY transaction_id ORDER BY fetched_at, fetch_id, row_pos) AS displaced_by
    FROM (SELECT DISTINCT * FROM fetched_transactions WHERE transaction_id IS NOT NULL)
)
SELECT fetch_id AS source_fetch_id, row_pos, transaction_id, account_id, amount, date, name, pending, category_id,
       location.city AS location_city, displaced_by AS file_import_id
FROM versions
WHERE displaced_by IS NOT NULL
