-- What ledger.stream_account_sessions returns, in DuckDB SQL over the input tables.
WITH marked AS (
    SELECT *, (execution_timestamp - lag(execution_timestamp) OVER by_execution
        > INTERVAL 30 MINUTE) IS true AS follows_pause
    FROM fact_transactions
    WHERE account_id IS NOT NULL AND execution_timestamp IS NOT NULL
    WINDOW by_execution AS (PARTITION BY account_id ORDER BY execution_timestamp NULLS LAST)
), numbered AS (
    SELECT *, sum(follows_pause::INT) OVER by_execution AS session_no
    FROM marked
    WINDOW by_execution AS (PARTITION BY account_id ORDER BY execution_timestamp NULLS LAST)
)
SELECT account_id, min(execution_timestamp) AS started_at, max(execution_timestamp) AS ended_at,
    count(*) AS total_transactions,
    sum(if(transaction_type = 'Deposit', amount, -amount))::DECIMAL(25, 2) AS net_flow
FROM numbered
GROUP BY account_id, session_no
