-- What branches.year_over_year_flow returns, in DuckDB SQL over the input tables.
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series (d)
), months AS (
    SELECT region, year(full_date)::INT AS year, month(full_date)::INT AS month,
        sum(if(transaction_type = 'Deposit', amount, 0))::DECIMAL(25, 2) AS total_deposits,
        sum(if(transaction_type = 'Deposit', amount, -amount))::DECIMAL(25, 2) AS net_flow
    FROM fact_transactions JOIN dim_branches USING (branch_id) JOIN days USING (date_id)
    GROUP BY ALL
)
SELECT m.*, p.total_deposits AS prior_deposits, p.net_flow AS prior_net_flow,
    CASE WHEN p.total_deposits > 0
        THEN (m.total_deposits - p.total_deposits)::DOUBLE / p.total_deposits::DOUBLE
    END AS deposit_growth
FROM months m
LEFT JOIN months p ON p.region = m.region AND p.month = m.month AND p.year = m.year - 1
