-- What overview.analyze_loaded_warehouse returns, in DuckDB SQL over the input tables.
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series (d)
), fed AS (
    SELECT *, 1 AS delivery_no FROM fact_transactions
    UNION ALL
    SELECT DISTINCT *, 2 FROM ledger_feed ANTI JOIN fact_transactions USING (transaction_id)
), screened AS (
    SELECT *, CASE
        WHEN transaction_id IS NULL OR transaction_type IS NULL OR amount IS NULL THEN 'missing'
        WHEN length(rtrim(transaction_type, ' ')) > 30 THEN 'too_long'
        WHEN abs(amount) >= 10000000000000 THEN 'overflow'
        WHEN account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM dim_accounts)
            OR branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM dim_branches)
            OR date_id NOT IN (SELECT date_id FROM days) THEN 'orphan'
    END AS fault
    FROM (SELECT DISTINCT * REPLACE (round(amount, 2) AS amount) FROM stg_transactions)
), checked AS (
    SELECT *, coalesce(fault, if(
        transaction_id IN (SELECT transaction_id FROM fed)
            OR line_id > min(line_id) OVER (PARTITION BY transaction_id, fault),
        'duplicate', 'loaded'
    )) AS status
    FROM screened
), ledger AS (
    SELECT *, if(transaction_type = 'Deposit', amount, -amount) AS change
    FROM (
        FROM fed
        UNION ALL BY NAME
        SELECT *, line_id AS seq, 3 AS delivery_no FROM checked WHERE status = 'loaded'
    )
), judged AS (
    SELECT *, amount * count(*) OVER account > 3 * sum(amount) OVER account AS is_anomaly,
        sum(change) OVER (account ORDER BY execution_timestamp NULLS LAST) AS rolling
    FROM ledger
    WINDOW account AS (PARTITION BY account_id)
), accounts AS (
    SELECT account_id, dim_customers.customer_id, count(transaction_id) AS total_transactions,
        count(*) FILTER (is_anomaly AND dim_customers.customer_id IS NOT NULL) AS anomalies,
        sum(if(is_anomaly, amount, 0)) AS anomaly_amount,
        min(rolling) FILTER (dim_customers.customer_id IS NOT NULL) AS lowest_balance,
        sum(change) FILTER (full_date IS NOT NULL) AS closing_balance,
        count(*) > 3 AND min(amount) = max(amount) AS salami_alert
    FROM dim_accounts
    LEFT JOIN dim_customers ON dim_accounts.customer_id = dim_customers.customer_id
    LEFT JOIN judged USING (account_id) LEFT JOIN days USING (date_id)
    GROUP BY ALL
), cases AS (
    SELECT customer_id, row_number() OVER (
        ORDER BY sum(salami_alert::INT) DESC, sum(anomaly_amount) DESC, customer_id
    ) AS case_priority
    FROM accounts
    WHERE customer_id IS NOT NULL AND (salami_alert OR anomalies > 0)
    GROUP BY customer_id
)
SELECT account_id, total_transactions, anomalies, lowest_balance::DECIMAL(25, 2) AS lowest_balance,
    closing_balance::DECIMAL(25, 2) AS closing_balance, salami_alert, case_priority
FROM accounts LEFT JOIN cases USING (customer_id)
