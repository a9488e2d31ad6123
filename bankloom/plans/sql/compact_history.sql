WITH marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY transaction_id ORDER BY fetched_at, fetch_id, row_pos) AS is_new
    FROM (SELECT DISTINCT *, struct_pack(account_id, amount, date, name, pending, category_id) AS state FROM fetched_transactions)
), numbered AS (
    SELECT *, count_if(is_new) OVER (PARTITION BY transaction_id ORDER BY fetched_at, fetch_id, row_pos)::BIGINT AS version_no
    FROM marked
), periods AS (
    SELECT transaction_id, version_no, account_id, amount, date, name, pending, category_id,
           min(fetched_at) AS valid_from, count(*) AS n_rows
    FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE (n_rows), lead(valid_from) OVER (PARTITION BY transaction_id ORDER BY version_no) AS valid_to, n_rows
FROM periods
