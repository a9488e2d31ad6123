WITH keys (table_name, fetch_id, key_value, n_rows, n_distinct_rows) AS (
    SELECT 'fetched_transactions', fetch_id, transaction_id, count(*), count(DISTINCT whole_row)
    FROM fetched_transactions AS whole_row GROUP BY ALL
    UNION ALL
    SELECT 'fetched_accounts', fetch_id, account_id, count(*), count(DISTINCT whole_row)
    FROM fetched_accounts AS whole_row GROUP BY ALL
    UNION ALL
    SELECT 'fetched_credit', fetch_id, account_id, count(*), count(DISTINCT whole_row)
    FROM fetched_credit AS whole_row GROUP BY ALL
    UNION ALL
    SELECT 'fetched_categories', fetch_id, category_id, count(*), count(DISTINCT whole_row)
    FROM fetched_categories AS whole_row GROUP BY ALL
    UNION ALL
    SELECT 'fetched_series', fetch_id, direction || ':' || stream_id, count(*), count(DISTINCT whole_row)
    FROM fetched_series AS whole_row GROUP BY ALL
    UNION ALL
    SELECT 'card_statements', NULL, transaction_id::VARCHAR, count(*), count(DISTINCT whole_row)
    FROM card_statements AS whole_row GROUP BY ALL
)
SELECT * FROM keys WHERE key_value IS NOT NULL AND n_rows > 1
