-- What reconciliation.ledger_control_totals returns, in DuckDB SQL over the input tables.
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series (d)
), outcomes AS (
    SELECT transaction_type, amount, 'daily_branch_activity' AS report,
        CASE WHEN branch_code IS NULL THEN 'no_branch' WHEN full_date IS NULL THEN 'no_day'
            ELSE 'included' END AS outcome
    FROM fact_transactions LEFT JOIN dim_branches USING (branch_id) LEFT JOIN days USING (date_id)
    UNION ALL
    SELECT transaction_type, amount, 'rolling_balances',
        CASE WHEN account_type IS NULL THEN 'no_account' WHEN full_name IS NULL THEN 'no_owner'
            ELSE 'included' END
    FROM fact_transactions
    LEFT JOIN dim_accounts USING (account_id)
    LEFT JOIN dim_customers USING (customer_id)
)
SELECT report, outcome,
    count(*) AS total_transactions,
    sum(amount)::DECIMAL(25, 2) AS total_amount,
    sum(if(transaction_type = 'Deposit', amount, -amount))::DECIMAL(25, 2) AS net_flow
FROM outcomes
GROUP BY ALL
