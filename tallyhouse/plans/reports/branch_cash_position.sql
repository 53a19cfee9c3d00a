-- What branches.branch_cash_position returns, in DuckDB SQL over the input tables.
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series (d)
), daily AS (
    SELECT branch_id, full_date,
        coalesce(sum(if(transaction_type = 'Deposit', amount, -amount)), 0) AS flow
    FROM (SELECT branch_id, unnest((SELECT list(date_id) FROM days)) AS date_id FROM dim_branches)
    JOIN days USING (date_id)
    LEFT JOIN fact_transactions USING (branch_id, date_id)
    GROUP BY ALL
)
SELECT branch_id, full_date,
    flow::DECIMAL(25, 2) AS net_daily_flow,
    (sum(flow) OVER by_day)::DECIMAL(25, 2) AS cash_position,
    (sum(flow) OVER (by_day ROWS 29 PRECEDING))::DECIMAL(25, 2) AS net_flow_30d
FROM daily
WINDOW by_day AS (PARTITION BY branch_id ORDER BY full_date)
