WITH versions AS (
    SELECT *, lead(fetch_id) OVER (PARTITION BY account_id ORDER BY fetched_at, fetch_id, row_pos) AS displaced_by
    FROM (SELECT DISTINCT * FROM fetched_credit WHERE account_id IS NOT NULL)
), rates AS (
    SELECT *, unnest(aprs) AS rate, (generate_subscripts(aprs, 1) - 1)::INT AS child_pos FROM versions
)
SELECT fetch_id AS source_fetch_id, row_pos, child_pos, account_id,
       rate.apr_percentage, rate.apr_type, rate.balance_subject_to_apr, rate.interest_charge_amount,
       displaced_by IS NULL AS is_current, coalesce(displaced_by, fetch_id) AS file_import_id
FROM rates
WHERE rate IS NOT NULL
