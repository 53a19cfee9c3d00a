-- What anomalies.branch_outflow_spikes returns, in DuckDB SQL over the input tables.
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series (d)
), daily AS (
    SELECT branch_id, full_date,
        sum(if(transaction_type IN ('Withdrawal', 'Transfer'), amount, 0)) AS paid
    FROM (SELECT branch_id, unnest((SELECT list(date_id) FROM days)) AS date_id FROM dim_branches)
    JOIN days USING (date_id)
    LEFT JOIN fact_transactions USING (branch_id, date_id)
    GROUP BY ALL
)
SELECT branch_id, full_date, paid::DECIMAL(25, 2) AS total_outflows,
    (sum(paid) OVER history)::DOUBLE / 28 AS usual_outflows
FROM daily
WINDOW history AS (
    PARTITION BY branch_id ORDER BY full_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
)
QUALIFY full_date >= DATE '2024-01-29' AND sum(paid) OVER history > 0
    AND paid * 28 > 3 * sum(paid) OVER history
