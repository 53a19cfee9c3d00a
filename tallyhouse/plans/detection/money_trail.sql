-- What transfers.money_trail returns, in DuckDB SQL over the input tables.
WITH RECURSIVE legs AS (
    SELECT execution_timestamp, amount,
        count(*) FILTER (transaction_type = 'Transfer') AS transfers,
        count(*) FILTER (transaction_type = 'Deposit') AS deposits,
        min(account_id) FILTER (transaction_type = 'Transfer') AS payer,
        min(account_id) FILTER (transaction_type = 'Deposit') AS payee
    FROM fact_transactions
    WHERE account_id IS NOT NULL AND execution_timestamp IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT * FROM legs WHERE transfers = 1 AND deposits = 1 AND payer <> payee
), suspects AS (
    SELECT account_id
    FROM fact_transactions
    GROUP BY account_id
    HAVING count(account_id) > 3 AND count(DISTINCT amount) = 1
), arrivals AS (
    SELECT payee AS account_id, execution_timestamp AS arrived_at, true AS is_first_hop
    FROM links JOIN suspects ON account_id = payer
    UNION
    SELECT payee, execution_timestamp, false
    FROM links JOIN arrivals ON account_id = payer AND execution_timestamp >= arrived_at
)
SELECT account_id, min(arrived_at) AS reached_at, bool_or(is_first_hop) AS direct
FROM arrivals ANTI JOIN suspects USING (account_id)
GROUP BY ALL
