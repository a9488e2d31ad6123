WITH cards AS (
    SELECT * FROM fetched_credit
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
), accounts AS (
    SELECT * FROM fetched_accounts
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC, fetch_id DESC, row_pos DESC) = 1
), rates AS (
    SELECT account_id,
           sum(rate.apr_percentage * rate.balance_subject_to_apr) FILTER (rate.balance_subject_to_apr > 0)
               / sum(rate.balance_subject_to_apr) FILTER (rate.balance_subject_to_apr > 0 AND rate.apr_percentage IS NOT NULL)
               AS weighted_apr,
           sum(rate.interest_charge_amount)::DECIMAL(20, 2) AS interest_charged
    FROM (SELECT account_id, unnest(aprs) AS rate FROM cards)
    GROUP BY account_id
)
SELECT account_id, is_overdue, last_statement_balance,
       balances.current AS current_balance, balances."limit" AS balance_limit,
       IF(balance_limit > 0, current_balance / balance_limit, NULL) AS utilisation, weighted_apr, interest_charged
FROM cards LEFT JOIN accounts USING (account_id) LEFT JOIN rates USING (account_id)
