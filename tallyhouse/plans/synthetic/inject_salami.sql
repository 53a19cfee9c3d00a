-- What fraud.inject_salami returns, in DuckDB SQL over the input tables.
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
)
SELECT transaction_id, arrival_no, account_id, branch_id, date_id, transaction_type, amount,
    execution_timestamp, planted
FROM altered
