WITH fetched AS (
    SELECT 'fetched_transactions' AS table_name, token_id, fetch_id, fetched_at FROM fetched_transactions
    UNION ALL
    SELECT 'fetched_accounts' AS table_name, token_id, fetch_id, fetched_at FROM fetched_accounts
    UNION ALL
    SELECT 'fetched_credit' AS table_name, token_id, fetch_id, fetched_at FROM fetched_credit
    UNION ALL
    SELECT 'fetched_series' AS table_name, token_id, fetch_id, fetched_at FROM fetched_series
)
SELECT table_name, token_id, IF(access_token = '', 'no_token', 'no_login') AS reason,
       count(*) AS n_removed, count(DISTINCT fetch_id) AS n_fetches, max(fetched_at) AS last_fetched_at
FROM fetched LEFT JOIN bank_logins USING (token_id)
WHERE coalesce(access_token, '') = ''
GROUP BY ALL
