-- What branches.top_accounts_per_branch returns, in DuckDB SQL over the input tables.
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series (d)
), outflows AS (
    SELECT branch_id, year(full_date)::INT AS year, quarter(full_date)::INT AS quarter, account_id,
        sum(amount)::DECIMAL(25, 2) AS total_outflows
    FROM fact_transactions JOIN dim_branches USING (branch_id) JOIN days USING (date_id)
    WHERE transaction_type IN ('Withdrawal', 'Transfer') AND account_id IS NOT NULL
    GROUP BY ALL
)
SELECT branch_id, year, quarter,
    (row_number() OVER (peers ORDER BY total_outflows DESC, account_id))::INT AS place,
    account_id, total_outflows,
    CASE WHEN sum(total_outflows) OVER peers > 0
        THEN total_outflows::DOUBLE / (sum(total_outflows) OVER peers)::DOUBLE
    END AS outflow_share
FROM outflows
WINDOW peers AS (PARTITION BY branch_id, year, quarter)
QUALIFY place <= 5
