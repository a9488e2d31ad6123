WITH current_transactions AS (
    SELECT * FROM fetched_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
), parties AS (
    SELECT *, unnest(counterparties) AS party, (generate_subscripts(counterparties, 1) - 1)::INT AS child_pos
    FROM current_transactions
)
SELECT transaction_id, child_pos, party.name, party.type, party.website, party.logo_url,
       party.confidence_level, party.entity_id, party.phone_number, fetch_id AS file_import_id
FROM parties
WHERE party IS NOT NULL
