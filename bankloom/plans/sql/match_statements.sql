WITH current_transactions AS (
    SELECT * FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
), lines AS (
    SELECT *, row_number() OVER () AS line_no FROM card_statements
)
SELECT line.transaction_id AS statement_id, line.account_id, posted_date, line.amount,
       count(feed.transaction_id) OVER (PARTITION BY line_no) AS n_candidates,
       feed.transaction_id AS matched_id, (posted_date - feed.date)::INT AS days_apart
FROM lines AS line
LEFT JOIN current_transactions AS feed
  ON feed.account_id = line.account_id AND feed.amount = -line.amount
 AND NOT feed.pending AND abs(posted_date - feed.date) <= 3
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY abs(days_apart), matched_id) = 1
