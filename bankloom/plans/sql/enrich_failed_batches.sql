WITH batched AS (
    SELECT *, (row_number() OVER (ORDER BY transaction_id, payeee, amount) - 1) // 100 AS batch_no
    FROM card_statements
    WHERE transaction_id IS NOT NULL AND payeee IS NOT NULL AND amount IS NOT NULL
)
SELECT batch_no, count(*) AS n_rows, min(transaction_id) AS first_id, max(transaction_id) AS last_id,
       sum(abs(amount))::DECIMAL(20, 2) AS total_amount,
       bool_or(length(payeee) NOT BETWEEN 1 AND 255) AS failed, IF(failed, 0, n_rows) AS n_enriched
FROM batched
GROUP BY batch_no
