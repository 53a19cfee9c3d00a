-- What exports.export_wide_ledger returns, in DuckDB SQL over the input tables.
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series (d)
), totals AS (
    SELECT account_id, count(*) AS row_count, sum(amount) AS amount_sum
    FROM fact_transactions
    GROUP BY ALL
)
SELECT transaction_id, account_id, transaction_type, amount,
    if(transaction_type = 'Deposit', amount, -amount) AS signed_amount,
    full_date, year(full_date)::INT AS year, month(full_date)::INT AS month,
    isodow(full_date) >= 6 AS is_weekend,
    branch_code, region, account_type, is_active, customer_id, full_name, risk_tier,
    amount_sum::DOUBLE / row_count AS avg_transaction_size
FROM fact_transactions
LEFT JOIN days USING (date_id)
LEFT JOIN dim_branches USING (branch_id)
LEFT JOIN totals USING (account_id)
LEFT JOIN dim_accounts USING (account_id)
LEFT JOIN dim_customers USING (customer_id)
