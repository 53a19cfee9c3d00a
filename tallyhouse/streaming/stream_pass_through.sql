-- What alerts.stream_pass_through returns, in DuckDB SQL over the input tables.
SELECT d.transaction_id AS deposit_id, o.transaction_id AS outflow_id, account_id, amount,
    d.execution_timestamp AS deposited_at, o.execution_timestamp AS left_at
FROM fact_transactions d JOIN fact_transactions o USING (account_id, amount)
WHERE amount > 0 AND d.transaction_type = 'Deposit'
    AND o.transaction_type IN ('Withdrawal', 'Transfer')
    AND left_at BETWEEN deposited_at AND deposited_at + INTERVAL 60 MINUTE
