-- What balances.overdraft_episodes returns, in DuckDB SQL over the input tables.
WITH instants AS (
    SELECT account_id, execution_timestamp, count(*) AS row_count,
        sum(sum(if(transaction_type = 'Deposit', amount, -amount))) OVER by_execution AS balance,
        lead(execution_timestamp) OVER by_execution AS next_instant
    FROM fact_transactions
    WHERE account_id IS NOT NULL AND execution_timestamp IS NOT NULL
    GROUP BY account_id, execution_timestamp
    WINDOW by_execution AS (PARTITION BY account_id ORDER BY execution_timestamp NULLS LAST)
), numbered AS (
    SELECT *, sum((balance >= 0)::INT) OVER by_execution AS episode
    FROM instants
    WINDOW by_execution AS (PARTITION BY account_id ORDER BY execution_timestamp NULLS LAST)
)
SELECT account_id,
    min(execution_timestamp) AS started_at,
    last(next_instant ORDER BY execution_timestamp) AS ended_at,
    min(balance)::DECIMAL(25, 2) AS lowest_balance,
    sum(row_count)::BIGINT AS total_transactions
FROM numbered
WHERE balance < 0
GROUP BY account_id, episode
