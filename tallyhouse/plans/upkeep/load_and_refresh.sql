-- What deployment.load_and_refresh returns, in DuckDB SQL over the input tables.
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series (d)
), ledger AS (
    SELECT *, false AS is_added FROM fact_transactions
    UNION ALL
    SELECT DISTINCT *, true FROM ledger_feed ANTI JOIN fact_transactions USING (transaction_id)
), states AS (
    SELECT *, unnest(if(is_added, [true], [false, true])) AS is_after FROM ledger
), owned AS (
    SELECT *, amount * count(*) OVER account > 3 * sum(amount) OVER account AS is_anomaly,
        sum(if(transaction_type = 'Deposit', amount, -amount))
            OVER (account ORDER BY execution_timestamp NULLS LAST) AS balance
    FROM states JOIN dim_accounts USING (account_id) JOIN dim_customers USING (customer_id)
    WINDOW account AS (PARTITION BY is_after, account_id)
), report_rows (report, is_after, figure) AS (
    SELECT 'daily_branch_activity', is_after, sum(if(transaction_type = 'Deposit', amount, -amount))
    FROM states JOIN dim_branches USING (branch_id) JOIN days USING (date_id)
    GROUP BY is_after, full_date, branch_code, region
    UNION ALL
    SELECT 'transaction_anomalies', is_after, amount FROM owned WHERE is_anomaly
    UNION ALL
    SELECT 'rolling_balances', is_after, balance FROM owned
    UNION ALL
    SELECT 'salami_slicing_alerts', is_after, count(*)
    FROM states
    GROUP BY is_after, account_id
    HAVING count(account_id) > 3 AND count(DISTINCT amount) = 1
), reports (report, is_live) AS (
    VALUES ('daily_branch_activity', false), ('transaction_anomalies', false),
        ('rolling_balances', false), ('salami_slicing_alerts', true)
)
SELECT report,
    count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after = is_live) AS rows_after_load,
    count(*) FILTER (is_after) AS rows_after_refresh,
    coalesce(sum(figure) FILTER (is_after), 0) AS control_total
FROM reports LEFT JOIN report_rows USING (report)
GROUP BY report
