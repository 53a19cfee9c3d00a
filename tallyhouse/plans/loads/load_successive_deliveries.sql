-- What deliveries.load_successive_deliveries returns, in DuckDB SQL over the input tables.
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
)
SELECT transaction_id, delivery_no, account_id, amount::DECIMAL(15, 2) AS amount,
    (sum(change) OVER (PARTITION BY account_id ORDER BY delivery_no, seq, transaction_id))
        ::DECIMAL(25, 2) AS post_transaction_balance
FROM ledger
