WITH records AS (
    SELECT token_id, fetch_id, fetched_at, transaction_id,
           struct_pack(account_id, amount, date, name, pending, category_id) AS state,
           dense_rank() OVER (PARTITION BY token_id ORDER BY fetched_at, fetch_id) AS snapshot_no
    FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY token_id, fetch_id, fetched_at, transaction_id ORDER BY row_pos DESC) = 1
), snapshots AS (
    SELECT *, lag(fetch_id) OVER (PARTITION BY token_id ORDER BY snapshot_no) AS previous_fetch_id
    FROM (SELECT DISTINCT token_id, fetch_id, fetched_at, snapshot_no FROM records)
), compared AS (
    SELECT token_id, snapshot_no, state, earlier
    FROM records
    FULL JOIN (SELECT token_id, snapshot_no + 1 AS snapshot_no, transaction_id, state AS earlier FROM records)
    USING (token_id, snapshot_no, transaction_id)
)
SELECT token_id, fetch_id, fetched_at, previous_fetch_id,
       count(*) FILTER (earlier IS NULL) AS n_added,
       count(*) FILTER (state IS NULL) AS n_dropped,
       count(*) FILTER (state IS NOT NULL AND earlier IS NOT NULL AND state IS DISTINCT FROM earlier) AS n_changed,
       count(*) FILTER (state IS NOT DISTINCT FROM earlier) AS n_unchanged
FROM snapshots JOIN compared USING (token_id, snapshot_no)
GROUP BY ALL
