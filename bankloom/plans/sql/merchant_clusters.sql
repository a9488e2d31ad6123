WITH RECURSIVE pairs AS (
    SELECT DISTINCT trim(lower(merchant_name), ' ') AS merchant_key, nullif(merchant_entity_id, '') AS entity
    FROM fetched_transactions
    WHERE merchant_key != ''
), reachable (member, other) AS (
    SELECT merchant_key, merchant_key FROM pairs
    UNION
    SELECT member, far.merchant_key
    FROM reachable JOIN pairs AS near ON near.merchant_key = other JOIN pairs AS far USING (entity)
), clusters AS (
    SELECT member AS merchant_key, min(other) AS cluster_key, count(*) AS n_names FROM reachable GROUP BY member
)
SELECT DISTINCT merchant_key, cluster_key, n_names, count(DISTINCT entity) OVER (PARTITION BY cluster_key) AS n_entities
FROM clusters JOIN pairs USING (merchant_key)
