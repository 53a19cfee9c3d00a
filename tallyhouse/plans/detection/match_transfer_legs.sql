-- What transfers.match_transfer_legs returns, in DuckDB SQL over the input tables.
WITH legs AS (
    SELECT execution_timestamp, amount,
        count(*) FILTER (transaction_type = 'Transfer') AS transfers,
        count(*) FILTER (transaction_type = 'Deposit') AS deposits,
        min(account_id) FILTER (transaction_type = 'Transfer') AS payer,
        min(account_id) FILTER (transaction_type = 'Deposit') AS payee,
        min(transaction_id) FILTER (transaction_type = 'Deposit') AS any_deposit
    FROM fact_transactions
    WHERE account_id IS NOT NULL AND execution_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT transaction_id, account_id, amount,
    CASE WHEN account_id IS NULL OR coalesce(deposits, 0) = 0 THEN 'unmatched'
        WHEN transfers = 1 AND deposits = 1 AND payer <> payee THEN 'matched'
        ELSE 'ambiguous' END AS status,
    if(status = 'matched', any_deposit, NULL) AS deposit_id,
    if(status = 'matched', payee, NULL) AS to_account_id
FROM fact_transactions LEFT JOIN legs USING (execution_timestamp, amount)
WHERE transaction_type = 'Transfer'
