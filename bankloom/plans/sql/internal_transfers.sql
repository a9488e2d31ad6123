WITH current_transactions AS (
    SELECT * FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
)
SELECT sent.transaction_id AS out_id, received.transaction_id AS in_id, sent.token_id,
       sent.account_id AS from_account, received.account_id AS to_account, sent.amount, sent.date AS out_date,
       (received.date - sent.date)::INT AS days_apart
FROM current_transactions AS sent
JOIN current_transactions AS received
  ON received.token_id = sent.token_id AND received.amount = -sent.amount
 AND received.iso_currency_code IS NOT DISTINCT FROM sent.iso_currency_code
WHERE sent.amount > 0 AND NOT sent.pending AND NOT received.pending
  AND received.account_id != sent.account_id AND abs(received.date - sent.date) <= 3
QUALIFY row_number() OVER (PARTITION BY out_id ORDER BY abs(days_apart), in_id) = 1
    AND row_number() OVER (PARTITION BY in_id ORDER BY abs(days_apart), out_id) = 1
