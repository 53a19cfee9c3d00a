-- What refresh.refresh_branch_activity returns, in DuckDB SQL over the input tables.
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series (d)
), ledger AS (
    SELECT *, false AS is_added FROM fact_transactions
    UNION ALL
    SELECT DISTINCT *, true FROM ledger_feed ANTI JOIN fact_transactions USING (transaction_id)
)
SELECT full_date, branch_code, region,
    count(*) AS total_transactions,
    sum(if(transaction_type = 'Deposit', amount, 0))::DECIMAL(25, 2) AS total_deposits,
    sum(if(transaction_type IN ('Withdrawal', 'Transfer'), amount, 0))::DECIMAL(25, 2)
        AS total_outflows,
    sum(if(transaction_type = 'Deposit', amount, -amount))::DECIMAL(25, 2) AS net_daily_flow,
    CASE WHEN bool_and(is_added) THEN 'inserted' WHEN bool_or(is_added) THEN 'updated'
        ELSE 'unchanged' END AS change
FROM ledger JOIN dim_branches USING (branch_id) JOIN days USING (date_id)
GROUP BY ALL
