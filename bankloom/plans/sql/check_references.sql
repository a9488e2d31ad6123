WITH dangling AS (
    SELECT 'transaction_account' AS relation, child.account_id::VARCHAR AS missing_key
    FROM fetched_transactions AS child
    ANTI JOIN fetched_accounts AS parent ON child.account_id = parent.account_id
    UNION ALL
    SELECT 'transaction_category' AS relation, child.category_id::VARCHAR AS missing_key
    FROM fetched_transactions AS child
    ANTI JOIN fetched_categories AS parent ON child.category_id = parent.category_id
    UNION ALL
    SELECT 'transaction_login' AS relation, child.token_id::VARCHAR AS missing_key
    FROM fetched_transactions AS child
    ANTI JOIN bank_logins AS parent ON child.token_id = parent.token_id
    UNION ALL
    SELECT 'credit_account' AS relation, child.account_id::VARCHAR AS missing_key
    FROM fetched_credit AS child
    ANTI JOIN fetched_accounts AS parent ON child.account_id = parent.account_id
    UNION ALL
    SELECT 'series_member' AS relation, child.id::VARCHAR AS missing_key
    FROM (SELECT unnest(transaction_ids) AS id FROM fetched_series) AS child
    ANTI JOIN fetched_transactions AS parent ON child.id = parent.transaction_id
    UNION ALL
    SELECT 'login_institution' AS relation, child.bank_id::VARCHAR AS missing_key
    FROM bank_logins AS child
    ANTI JOIN institutions AS parent ON child.bank_id = parent.institution_id
)
SELECT relation, missing_key, count(*) AS n_references FROM dangling WHERE missing_key IS NOT NULL GROUP BY ALL
