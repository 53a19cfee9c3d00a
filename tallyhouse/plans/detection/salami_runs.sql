-- What salami.salami_runs returns, in DuckDB SQL over the input tables.
WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS account_rows,
        row_number() OVER (PARTITION BY account_id ORDER BY seq, transaction_id)
        - row_number() OVER (PARTITION BY account_id, amount ORDER BY seq, transaction_id) AS run
    FROM fact_transactions
    WHERE account_id IS NOT NULL
)
SELECT first(transaction_id ORDER BY seq, transaction_id) AS first_transaction_id,
    account_id, amount, count(*) AS run_length, min(seq) AS first_seq, max(seq) AS last_seq,
    count(*) = max(account_rows) AS whole_account
FROM placed
GROUP BY account_id, amount, run
HAVING count(*) > 3
