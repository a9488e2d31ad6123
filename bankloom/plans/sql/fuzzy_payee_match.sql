WITH payees AS (
    SELECT payee_key, list_distinct([payee_key[i:i + 2] FOR i IN range(1, length(payee_key) - 1)]) AS triples
    FROM (SELECT DISTINCT regexp_replace(lower(payeee), '[^a-z]', '', 'g') AS payee_key FROM card_statements)
), merchants AS (
    SELECT merchant_key, list_distinct([merchant_key[i:i + 2] FOR i IN range(1, length(merchant_key) - 1)]) AS triples
    FROM (SELECT DISTINCT regexp_replace(lower(merchant_name), '[^a-z]', '', 'g') AS merchant_key FROM fetched_transactions)
)
SELECT payee_key, merchant_key, count(*) / (n_payee + n_merchant - count(*)) AS similarity
FROM (SELECT payee_key, len(triples) AS n_payee, unnest(triples) AS triple FROM payees)
JOIN (SELECT merchant_key, len(triples) AS n_merchant, unnest(triples) AS triple FROM merchants) USING (triple)
GROUP BY payee_key, merchant_key, n_payee, n_merchant
HAVING similarity >= 0.6
