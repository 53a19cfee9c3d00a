-- What branches.calendar_dimension returns, in DuckDB SQL over the input tables.
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series (d)
)
SELECT date_id, full_date,
    year(full_date)::INT AS year,
    quarter(full_date)::INT AS quarter,
    month(full_date)::INT AS month,
    monthname(full_date) AS month_name,
    dayname(full_date) AS day_of_week,
    isodow(full_date) >= 6 AS is_weekend,
    count(transaction_id) AS total_transactions
FROM days LEFT JOIN fact_transactions USING (date_id)
GROUP BY date_id, full_date
