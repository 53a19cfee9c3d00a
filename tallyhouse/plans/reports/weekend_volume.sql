-- What branches.weekend_volume returns, in DuckDB SQL over the input tables.
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series (d)
), counted AS (
    SELECT *, isodow(full_date) >= 6 AS is_weekend
    FROM fact_transactions JOIN dim_branches USING (branch_id) JOIN days USING (date_id)
), period AS (
    SELECT isodow(full_date) >= 6 AS is_weekend, count(*) AS day_count
    FROM days
    WHERE full_date >= (SELECT min(full_date) FROM counted)
        AND full_date <= (SELECT max(full_date) FROM counted)
    GROUP BY ALL
)
SELECT branch_id, is_weekend,
    coalesce(day_count, 0)::INT AS calendar_days,
    count(amount) AS total_transactions,
    coalesce(sum(amount), 0)::DECIMAL(25, 2) AS total_amount,
    count(amount) / day_count AS transactions_per_day,
    coalesce(sum(amount), 0)::DOUBLE / day_count AS amount_per_day
FROM (SELECT branch_id, unnest([false, true]) AS is_weekend FROM dim_branches)
LEFT JOIN period USING (is_weekend)
LEFT JOIN counted USING (branch_id, is_weekend)
GROUP BY branch_id, is_weekend, day_count
