WITH current_transactions AS (
    SELECT * FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
), payments AS (
    SELECT *, IF(amount > 0, 'OUTFLOW', 'INFLOW') AS direction, trim(lower(coalesce(merchant_name, name)), ' ') AS merchant_key
    FROM current_transactions
    WHERE NOT pending AND date IS NOT NULL AND amount != 0 AND merchant_key != ''
), gaps AS (
    SELECT *, nullif(date - lag(date) OVER (PARTITION BY account_id, direction, merchant_key ORDER BY date), 0) AS gap
    FROM payments
)
SELECT account_id, direction, merchant_key,
       md5(md5(account_id) || md5(direction) || md5(merchant_key)) AS stream_id,
       CASE WHEN median(gap) BETWEEN 6 AND 8 THEN 'WEEKLY'
            WHEN median(gap) BETWEEN 12 AND 16 THEN 'BIWEEKLY'
            WHEN median(gap) BETWEEN 27 AND 33 THEN 'MONTHLY'
            WHEN median(gap) BETWEEN 350 AND 380 THEN 'ANNUALLY' END AS frequency,
       min(date) AS first_date, max(date) AS last_date, count(*) AS n_transactions,
       -- The mean in whole cents, because dividing decimals would give a double.
       (sign(sum(amount)) * ((abs(sum(amount)) * 200 + count(*))::HUGEINT // (2 * count(*))) * 0.01)::DECIMAL(10, 2)
           AS average_amount,
       last(amount ORDER BY date, transaction_id) AS last_amount,
       DATE '2025-06-30' - max(date) <= 2 * median(gap) AS is_active
FROM gaps
GROUP BY account_id, direction, merchant_key
HAVING count(DISTINCT date) >= 3 AND frequency IS NOT NULL
