-- What branches.branch_flow_rollup returns, in DuckDB SQL over the input tables.
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series (d)
), counted AS (
    SELECT *, year(full_date)::INT AS year, quarter(full_date)::INT AS quarter,
        month(full_date)::INT AS month
    FROM fact_transactions JOIN dim_branches USING (branch_id) JOIN days USING (date_id)
)
SELECT region, branch_code, year, quarter, month,
    count(*) AS total_transactions,
    sum(if(transaction_type = 'Deposit', amount, 0))::DECIMAL(25, 2) AS total_deposits,
    sum(if(transaction_type IN ('Withdrawal', 'Transfer'), amount, 0))::DECIMAL(25, 2)
        AS total_outflows,
    sum(if(transaction_type = 'Deposit', amount, -amount))::DECIMAL(25, 2) AS net_flow
FROM counted
GROUP BY ROLLUP (region, branch_code), ROLLUP (year, quarter, month)
HAVING count(*) > 0
