SELECT DISTINCT hold.account_id, hold.transaction_id AS pending_id, posting.transaction_id AS posted_id
FROM fetched_transactions AS hold
JOIN fetched_transactions AS posting
  ON posting.account_id = hold.account_id AND posting.pending_transaction_id = hold.transaction_id
WHERE hold.pending AND NOT posting.pending
