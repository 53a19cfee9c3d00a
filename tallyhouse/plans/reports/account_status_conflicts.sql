-- What reconciliation.account_status_conflicts returns, in DuckDB SQL over the input tables.
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series (d)
)
SELECT account_id, 'before_opening' AS conflict, opened_date, count(*) AS total_transactions,
    sum(if(transaction_type = 'Deposit', amount, -amount))::DECIMAL(25, 2) AS net_amount
FROM fact_transactions JOIN dim_accounts USING (account_id) JOIN days USING (date_id)
WHERE full_date < opened_date
GROUP BY ALL
UNION ALL
SELECT account_id, 'closed_with_balance', opened_date, count(*),
    sum(if(transaction_type = 'Deposit', amount, -amount))::DECIMAL(25, 2) AS net_amount
FROM fact_transactions JOIN dim_accounts USING (account_id)
WHERE NOT is_active
GROUP BY ALL
HAVING net_amount <> 0
