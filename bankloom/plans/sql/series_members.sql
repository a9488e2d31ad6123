WITH first_series AS (
    SELECT * FROM fetched_series
    QUALIFY row_number() OVER (PARTITION BY direction, stream_id ORDER BY fetched_at, fetch_id, row_pos) = 1
)
SELECT direction, transaction_id, stream_id, fetch_id AS file_import_id
FROM (SELECT *, unnest(transaction_ids) AS transaction_id FROM first_series)
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY direction, transaction_id ORDER BY fetched_at, fetch_id, row_pos) = 1
