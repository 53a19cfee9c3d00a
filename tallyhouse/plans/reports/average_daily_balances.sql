-- What statements.average_daily_balances returns, in DuckDB SQL over the input tables.
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series (d)
), counted AS (
    SELECT * FROM fact_transactions JOIN days USING (date_id) WHERE account_id IS NOT NULL
), account_days AS (
    SELECT account_id, unnest(range(
        date_trunc('quarter', min(full_date)),
        (SELECT date_trunc('quarter', max(full_date)) + INTERVAL 3 MONTH FROM counted),
        INTERVAL 1 DAY
    ))::DATE AS full_date
    FROM counted
    GROUP BY account_id
), balances AS (
    SELECT account_id, full_date,
        sum(coalesce(sum(if(transaction_type = 'Deposit', amount, -amount)), 0))
            OVER (PARTITION BY account_id ORDER BY full_date) AS balance
    FROM account_days LEFT JOIN counted USING (account_id, full_date)
    GROUP BY account_id, full_date
)
SELECT account_id, year(full_date)::INT AS year, quarter(full_date)::INT AS quarter,
    sum(balance)::DOUBLE / count(*) AS average_balance,
    min(balance)::DECIMAL(25, 2) AS lowest_balance,
    count_if(balance < 0)::INT AS days_overdrawn
FROM balances
GROUP BY ALL
