-- What statements.monthly_account_statements returns, in DuckDB SQL over the input tables.
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series (d)
), counted AS (
    SELECT *, date_trunc('month', full_date)::DATE AS month_start
    FROM fact_transactions JOIN days USING (date_id)
    WHERE account_id IS NOT NULL
), account_months AS (
    SELECT account_id, unnest(generate_series(
        min(month_start), (SELECT max(month_start) FROM counted), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM counted
    GROUP BY account_id
), months AS (
    SELECT account_id, month_start, count(amount) AS total_transactions,
        sum(if(transaction_type = 'Deposit', amount, 0))::DECIMAL(25, 2) AS credits,
        sum(if(transaction_type <> 'Deposit', amount, 0))::DECIMAL(25, 2) AS debits
    FROM account_months LEFT JOIN counted USING (account_id, month_start)
    GROUP BY ALL
)
SELECT account_id, month_start, total_transactions,
    (sum(credits - debits) OVER by_month - credits + debits)::DECIMAL(25, 2) AS opening_balance,
    credits, debits,
    (sum(credits - debits) OVER by_month)::DECIMAL(25, 2) AS closing_balance
FROM months
WINDOW by_month AS (PARTITION BY account_id ORDER BY month_start)
