-- What ledger.stream_account_balances returns, in DuckDB SQL over the input tables.
WITH ledger AS (
    SELECT *, false AS is_added FROM fact_transactions
    UNION ALL
    SELECT DISTINCT *, true FROM ledger_feed ANTI JOIN fact_transactions USING (transaction_id)
)
SELECT transaction_id, account_id, seq,
    if(transaction_type = 'Deposit', amount, -amount) AS signed_amount,
    (sum(signed_amount) OVER by_arrival)::DECIMAL(25, 2) AS post_transaction_balance
FROM ledger
WINDOW by_arrival AS (PARTITION BY account_id ORDER BY is_added, seq, transaction_id)
QUALIFY is_added
