WITH latest_series AS (
    SELECT * FROM fetched_series
    QUALIFY row_number() OVER (PARTITION BY direction, stream_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
), steps AS (
    SELECT *, unnest(range(1, (DATE '2025-09-30' - last_date) // 7 + 2)) AS k FROM latest_series WHERE is_active
)
SELECT direction, stream_id,
       (last_date + k * CASE frequency WHEN 'WEEKLY' THEN INTERVAL 7 DAYS
                                       WHEN 'BIWEEKLY' THEN INTERVAL 14 DAYS
                                       WHEN 'MONTHLY' THEN INTERVAL 1 MONTH
                                       WHEN 'ANNUALLY' THEN INTERVAL 12 MONTHS END)::DATE AS due_date,
       account_id, merchant_name, frequency, coalesce(average_amount.amount, last_amount.amount) AS expected_amount
FROM steps
WHERE due_date BETWEEN DATE '2025-07-01' AND DATE '2025-09-30'
