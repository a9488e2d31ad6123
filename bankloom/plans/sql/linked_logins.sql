WITH RECURSIVE pairs AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) > 1 AS is_joint
    FROM (SELECT DISTINCT token_id, account_id FROM fetched_accounts)
), reachable (member, other) AS (
    SELECT token_id, token_id FROM pairs
    UNION
    SELECT member, far.token_id
    FROM reachable JOIN pairs AS near ON near.token_id = other JOIN pairs AS far USING (account_id)
)
SELECT member AS token_id, min(other) AS household_id, count(DISTINCT other) AS n_logins,
       count(DISTINCT account_id) AS n_accounts, count(DISTINCT account_id) FILTER (is_joint) AS n_joint_accounts
FROM reachable JOIN pairs ON pairs.token_id = other
GROUP BY member
