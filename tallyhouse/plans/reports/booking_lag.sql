-- What reconciliation.booking_lag returns, in DuckDB SQL over the input tables.
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series (d)
)
SELECT branch_id, (full_date - execution_timestamp::DATE)::INT AS lag_days,
    count(*) AS total_transactions,
    sum(amount)::DECIMAL(25, 2) AS total_amount,
    sum(if(last_day(full_date) <> last_day(execution_timestamp), amount, 0))::DECIMAL(25, 2)
        AS other_month_amount
FROM fact_transactions LEFT JOIN days USING (date_id)
GROUP BY ALL
