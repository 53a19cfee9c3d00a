-- What reconciliation.balance_reconciliation returns, in DuckDB SQL over the input tables.
WITH balances AS (
    SELECT account_id, seq, if(transaction_type = 'Deposit', amount, -amount) AS movement,
        sum(movement) OVER by_arrival - sum(movement) OVER by_execution AS gap
    FROM fact_transactions
    WHERE account_id IS NOT NULL
    WINDOW by_arrival AS (PARTITION BY account_id ORDER BY seq, transaction_id),
        by_execution AS (PARTITION BY account_id ORDER BY execution_timestamp NULLS LAST)
)
SELECT account_id,
    count(*) AS total_transactions,
    count(*) FILTER (gap <> 0) AS mismatches,
    max(abs(gap))::DECIMAL(25, 2) AS largest_gap,
    min(seq) FILTER (gap <> 0) AS first_mismatch_seq,
    sum(movement)::DECIMAL(25, 2) AS final_balance
FROM balances
GROUP BY ALL
