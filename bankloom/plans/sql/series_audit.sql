WITH current_transactions AS (
    SELECT * FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
), first_series AS (
    SELECT * FROM fetched_series
    QUALIFY row_number() OVER (PARTITION BY direction, stream_id ORDER BY fetched_at, fetch_id, row_pos) = 1
), latest_series AS (
    SELECT * FROM fetched_series
    QUALIFY row_number() OVER (PARTITION BY direction, stream_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
), compared AS (
    SELECT direction, stream_id, latest_series.last_amount.amount - first_series.last_amount.amount AS price_change,
           list_distinct(coalesce(first_series.transaction_ids, [])) AS first_ids,
           list_distinct(coalesce(latest_series.transaction_ids, [])) AS latest_ids
    FROM first_series JOIN latest_series USING (direction, stream_id)
), known AS (
    SELECT direction, stream_id, count(*) AS n_known, sum(amount) AS member_total
    FROM (SELECT *, unnest(latest_ids) AS transaction_id FROM compared) JOIN current_transactions USING (transaction_id)
    GROUP BY ALL
)
SELECT direction, stream_id, len(first_ids) AS n_first, len(latest_ids) AS n_latest,
       n_latest - len(list_intersect(first_ids, latest_ids)) AS n_missed, n_latest - coalesce(n_known, 0) AS n_unknown,
       member_total::DECIMAL(20, 2) AS member_total, price_change::DECIMAL(11, 2) AS price_change
FROM compared LEFT JOIN known USING (direction, stream_id)
