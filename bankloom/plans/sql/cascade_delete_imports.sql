WITH versions AS (
    SELECT *, lead(fetch_id) OVER (PARTITION BY transaction_id ORDER BY fetched_at, fetch_id, row_pos) AS displaced_by
    FROM (SELECT DISTINCT * FROM fetched_transactions WHERE transaction_id IS NOT NULL)
), remaining AS (
    SELECT *, coalesce(list_count(counterparties), 0) AS n_parties FROM versions
    WHERE coalesce(displaced_by, fetch_id) NOT IN (
        SELECT fetch_id FROM fetched_transactions WHERE strftime(fetched_at, '%Y-%m') = '2025-05'
    )
)
SELECT transaction_id,
       max(fetch_id) FILTER (displaced_by IS NULL) AS current_import_id,
       count(displaced_by) AS n_history,
       sum(IF(displaced_by IS NULL, n_parties, 0))::BIGINT AS n_counterparties,
       sum(IF(displaced_by IS NULL, 0, n_parties))::BIGINT AS n_counterparty_history
FROM remaining
GROUP BY transaction_id
