-- What fraud.planted_fraud_drill returns, in DuckDB SQL over the input tables.
WITH ghost AS (
    SELECT coalesce(max(account_id), 0) + 1
    FROM (SELECT account_id FROM dim_accounts UNION ALL SELECT account_id FROM fact_transactions)
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY seq, transaction_id) AS arrival_no,
        arrival_no % 500 = 0 AS planted
    FROM fact_transactions
), altered AS (
    SELECT * REPLACE (
        if(planted, (FROM ghost), account_id) AS account_id,
        if(planted, 'Withdrawal', transaction_type) AS transaction_type,
        if(planted, 0.02, amount) AS amount
    )
    FROM numbered
), alerts AS (
    SELECT account_id, count(*) AS total_transactions, min(amount) AS repeated_amount,
        sum(if(transaction_type = 'Deposit', amount, -amount))::DECIMAL(25, 2) AS final_balance,
        bool_or(planted) AS is_ghost
    FROM altered
    GROUP BY account_id
    HAVING count(account_id) > 3 AND count(DISTINCT amount) = 1
), customer_ids AS (
    SELECT customer_id FROM dim_customers UNION ALL SELECT customer_id FROM dim_accounts
)
SELECT account_id,
    if(is_ghost, (SELECT coalesce(max(customer_id), 0) + 1 FROM customer_ids), customer_id)
        AS customer_id,
    if(is_ghost, 'System Daemon', full_name) AS full_name,
    if(is_ghost, 'Checking', account_type) AS account_type,
    total_transactions, repeated_amount AS amount, final_balance, is_ghost
FROM alerts LEFT JOIN dim_accounts USING (account_id) LEFT JOIN dim_customers USING (customer_id)
