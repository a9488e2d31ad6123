WITH stored AS (
    SELECT * FROM fetched_transactions
    WHERE received_at < DATE '2025-05-01'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
), incoming AS (
    SELECT * FROM fetched_transactions
    WHERE received_at >= DATE '2025-05-01'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
), merged AS (
    SELECT stored.*, 'kept' AS action, false AS is_stale FROM stored ANTI JOIN incoming USING (transaction_id)
    UNION ALL
    SELECT incoming.*, IF(stored.fetch_id IS NULL, 'inserted', 'replaced'),
           coalesce(incoming.fetched_at < stored.fetched_at, false)
    FROM incoming LEFT JOIN stored USING (transaction_id)
)
SELECT transaction_id, fetch_id, account_id, amount, date, name, pending,
       IF(category IS NULL, NULL, coalesce(list_aggregate(category, 'string_agg', ', '), '')) AS category,
       action, is_stale
FROM merged
