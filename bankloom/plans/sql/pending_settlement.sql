WITH current_transactions AS (
    SELECT * FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
)
SELECT hold.transaction_id AS pending_id, hold.account_id, hold.date AS pending_date, hold.amount AS pending_amount,
       count(posting.transaction_id) OVER (PARTITION BY hold.transaction_id) AS n_settlements,
       posting.transaction_id AS posted_id, posting.amount AS posted_amount,
       (posting.date - hold.date)::INT AS days_to_post, (posting.amount - hold.amount)::DECIMAL(11, 2) AS amount_change
FROM current_transactions AS hold
LEFT JOIN current_transactions AS posting ON posting.pending_transaction_id = hold.transaction_id AND NOT posting.pending
WHERE hold.pending
QUALIFY row_number() OVER (PARTITION BY hold.transaction_id ORDER BY posting.date NULLS LAST, posting.transaction_id) = 1
