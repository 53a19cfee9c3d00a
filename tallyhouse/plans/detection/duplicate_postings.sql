-- What timing.duplicate_postings returns, in DuckDB SQL over the input tables.
SELECT transaction_id, lag(transaction_id) OVER alike AS previous_transaction_id,
    account_id, amount,
    epoch_us(execution_timestamp) - epoch_us(lag(execution_timestamp) OVER alike)
        AS gap_microseconds
FROM fact_transactions
WHERE account_id IS NOT NULL AND execution_timestamp IS NOT NULL
WINDOW alike AS (
    PARTITION BY account_id, branch_id, transaction_type, amount
    ORDER BY execution_timestamp, seq, transaction_id
)
QUALIFY gap_microseconds <= 60000000
