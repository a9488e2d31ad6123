WITH RECURSIVE current_transactions AS (
    SELECT * FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
), descendants AS (
    SELECT transaction_id, transaction_id AS root_id, date AS root_date, amount AS root_amount, 0::BIGINT AS depth,
           IF(pending_transaction_id IS NULL, 'complete', 'broken') AS status
    FROM current_transactions
    WHERE pending_transaction_id IS NULL
       OR pending_transaction_id NOT IN (SELECT transaction_id FROM current_transactions)
    UNION ALL
    SELECT child.transaction_id, root_id, root_date, root_amount, depth + 1, status
    FROM descendants JOIN current_transactions AS child ON child.pending_transaction_id = descendants.transaction_id
)
SELECT transaction_id, root_id, root_date, root_amount, depth, coalesce(status, 'cycle') AS status
FROM current_transactions LEFT JOIN descendants USING (transaction_id)
WHERE pending_transaction_id IS NOT NULL
