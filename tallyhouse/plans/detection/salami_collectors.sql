-- What transfers.salami_collectors returns, in DuckDB SQL over the input tables.
WITH legs AS (
    SELECT execution_timestamp, amount,
        count(*) FILTER (transaction_type = 'Transfer') AS transfers,
        count(*) FILTER (transaction_type = 'Deposit') AS deposits,
        min(account_id) FILTER (transaction_type = 'Transfer') AS payer,
        min(account_id) FILTER (transaction_type = 'Deposit') AS payee
    FROM fact_transactions
    WHERE account_id IS NOT NULL AND execution_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT payee AS account_id, count(*) AS slices, count(DISTINCT payer) AS payers,
    sum(amount)::DECIMAL(25, 2) AS collected,
    min(execution_timestamp) AS first_slice_at, max(execution_timestamp) AS last_slice_at
FROM legs
WHERE transfers = 1 AND deposits = 1 AND payer <> payee AND amount > 0 AND amount < 1
GROUP BY payee
HAVING count(*) > 3
