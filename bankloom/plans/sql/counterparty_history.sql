WITH versions AS (
    SELECT *, lead(fetch_id) OVER (PARTITION BY transaction_id ORDER BY fetched_at, fetch_id, row_pos) AS displaced_by
    FROM (SELECT DISTINCT * FROM fetched_transactions WHERE transaction_id IS NOT NULL)
), parties AS (
    SELECT *, unnest(counterparties) AS party, (generate_subscripts(counterparties, 1) - 1)::INT AS child_pos FROM versions
)
SELECT fetch_id AS source_fetch_id, row_pos, child_pos, transaction_id,
       party.name, party.type, party.website, party.logo_url,
       party.confidence_level, party.entity_id, party.phone_number, displaced_by AS file_import_id
FROM parties
WHERE party IS NOT NULL AND displaced_by IS NOT NULL
