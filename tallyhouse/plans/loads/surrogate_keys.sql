-- What history.surrogate_keys returns, in DuckDB SQL over the input tables.
WITH ledger AS (
    SELECT *, false AS is_added FROM fact_transactions
    UNION ALL
    SELECT DISTINCT *, true FROM ledger_feed ANTI JOIN fact_transactions USING (transaction_id)
)
SELECT transaction_id, if(is_added, 2, 1) AS insert_no,
    row_number() OVER (ORDER BY is_added, seq, transaction_id) AS row_key
FROM ledger
