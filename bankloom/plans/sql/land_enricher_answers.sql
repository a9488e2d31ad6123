WITH answers AS (
    SELECT name AS payeee, merchant_name, website, location, personal_finance_category, counterparties,
           [party.name FOR party IN counterparties IF party.name IS NOT NULL] AS names
    FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
)
SELECT transaction_id::VARCHAR AS id, payeee AS description, abs(line.amount) AS amount,
       IF(line.amount < 0, 'OUTFLOW', 'INFLOW') AS direction, merchant_name, website,
       location.city AS location_city, location.lat AS location_lat,
       personal_finance_category."primary" AS personal_finance_category_primary,
       coalesce(len(counterparties), 0) AS n_counterparties,
       IF(len(names) > 0, array_to_string(names, ', '), NULL) AS counterparty_names
FROM card_statements AS line LEFT JOIN answers USING (payeee)
WHERE transaction_id IS NOT NULL AND payeee IS NOT NULL AND line.amount IS NOT NULL
