WITH marked AS (
    SELECT *, count_if(NOT is_overdue) OVER fetches AS n_good_before, lead(fetched_at) OVER fetches AS next_at
    FROM (SELECT DISTINCT * FROM fetched_credit WHERE account_id IS NOT NULL AND is_overdue IS NOT NULL)
    WINDOW fetches AS (PARTITION BY account_id ORDER BY fetched_at, fetch_id, row_pos)
)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY n_good_before) AS spell_no,
       min(fetched_at) AS started_at, max(fetched_at) AS last_seen_at,
       last(next_at ORDER BY fetched_at, fetch_id, row_pos) AS cured_at,
       count(*) AS n_snapshots, max(last_statement_balance) AS peak_balance
FROM marked
WHERE is_overdue
GROUP BY account_id, n_good_before
