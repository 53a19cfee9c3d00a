-- What transactions.load_warehouse returns, in DuckDB SQL over the input tables.
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series (d)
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
), valid_customers AS (
    SELECT line_id, full_name[:100] AS full_name, email[:150] AS email, risk_tier[:20] AS risk_tier
    FROM stg_customers s
    WHERE length(rtrim(s.full_name, ' ')) <= 100 AND length(rtrim(s.email, ' ')) <= 150
        AND (s.risk_tier IS NULL OR length(rtrim(s.risk_tier, ' ')) <= 20)
), valid_branches AS (
    SELECT branch_code[:20] AS branch_code
    FROM stg_branches s
    WHERE length(rtrim(s.branch_code, ' ')) <= 20 AND length(rtrim(region, ' ')) <= 50
        AND length(rtrim(city, ' ')) <= 50
), valid_accounts AS (
    SELECT *
    FROM stg_accounts
    WHERE length(rtrim(account_type, ' ')) <= 30 AND opened_date IS NOT NULL AND (
        owner_email IS NULL
        OR owner_email IN (SELECT email FROM dim_customers UNION SELECT email FROM valid_customers)
    )
), counts (table_name, rows_before, offered, valid, rows_loaded) AS (
    SELECT 'dim_branches', (SELECT count(*) FROM dim_branches), (SELECT count(*) FROM stg_branches),
        count(*),
        count(DISTINCT branch_code)
            FILTER (branch_code NOT IN (SELECT branch_code FROM dim_branches))
    FROM valid_branches
    UNION ALL
    SELECT 'dim_customers', (SELECT count(*) FROM dim_customers),
        (SELECT count(*) FROM stg_customers), count(*),
        count(DISTINCT email) FILTER (email NOT IN (SELECT email FROM dim_customers))
    FROM valid_customers
    UNION ALL
    SELECT 'dim_accounts', (SELECT count(*) FROM dim_accounts), (SELECT count(*) FROM stg_accounts),
        count(*), count(*)
    FROM valid_accounts
    UNION ALL
    SELECT 'fact_transactions', (SELECT count(*) FROM fact_transactions),
        (SELECT count(*) FROM screened), count(*),
        count(DISTINCT transaction_id)
            FILTER (transaction_id NOT IN (SELECT transaction_id FROM fact_transactions))
    FROM screened
    WHERE fault IS NULL
)
SELECT table_name, rows_before, rows_loaded, offered - valid AS rows_invalid,
    valid - rows_loaded AS rows_duplicate, rows_before + rows_loaded AS rows_after
FROM counts
