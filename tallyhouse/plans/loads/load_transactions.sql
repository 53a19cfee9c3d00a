-- What transactions.load_transactions returns, in DuckDB SQL over the input tables.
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
), checked AS (
    SELECT *, coalesce(fault, if(
        transaction_id IN (SELECT transaction_id FROM fact_transactions)
            OR line_id > min(line_id) OVER (PARTITION BY transaction_id, fault),
        'duplicate', 'loaded'
    )) AS status
    FROM screened
), openings AS (
    SELECT account_id AS holder, sum(if(transaction_type = 'Deposit', amount, -amount)) AS opening
    FROM fact_transactions
    GROUP BY ALL
)
SELECT line_id, status, transaction_id, account_id,
    if(status = 'loaded', amount, NULL)::DECIMAL(15, 2) AS amount,
    CASE WHEN status = 'loaded' THEN coalesce(opening, 0)
        + sum(if(transaction_type = 'Deposit', amount, -amount))
            OVER (PARTITION BY status, account_id ORDER BY line_id)
    END::DECIMAL(25, 2) AS post_transaction_balance
FROM checked LEFT JOIN openings ON holder IS NOT DISTINCT FROM account_id
