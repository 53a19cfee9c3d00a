-- What postings.load_posting_lines returns, in DuckDB SQL over the input tables.
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series (d)
), parsed AS (
    SELECT line_id,
        try_cast(parts[1] AS BIGINT) AS account_id,
        try_cast(parts[2] AS BIGINT) AS branch_id,
        try_cast(parts[3] AS INT) AS date_id,
        parts[4][:30] AS transaction_type,
        try_cast(round(try_cast(
            regexp_extract(parts[5], '^-?[0-9]+(\.[0-9]{1,3})?') AS DECIMAL(38, 3)
        ), 2) AS DECIMAL(15, 2)) AS amount,
        CASE
            WHEN len(parts) IS DISTINCT FROM 5 THEN 'bad_shape'
            WHEN NOT regexp_full_match(parts[1], '[0-9]{0,18}')
                OR NOT regexp_full_match(parts[2], '[0-9]{0,18}') THEN 'bad_id'
            WHEN parts[3] <> '' AND parts[3] NOT IN (SELECT days.date_id::VARCHAR FROM days)
                THEN 'bad_date'
            WHEN length(rtrim(parts[4], ' ')) > 30 THEN 'bad_type'
            WHEN NOT regexp_full_match(parts[5], '-?[0-9]+(\.[0-9]+)?') OR amount IS NULL
                THEN 'bad_amount'
        END AS fault
    FROM (SELECT line_id, string_split(raw_line, ',') AS parts FROM posting_lines)
), checked AS (
    SELECT *, coalesce(fault, if(
        account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM dim_accounts)
            OR branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM dim_branches),
        'orphan', 'loaded'
    )) AS status
    FROM parsed
), openings AS (
    SELECT account_id AS holder, sum(if(transaction_type = 'Deposit', amount, -amount)) AS opening
    FROM fact_transactions
    GROUP BY ALL
)
SELECT line_id, status, if(fault IS NULL, account_id, NULL) AS account_id,
    if(status = 'loaded', amount, NULL) AS amount,
    CASE WHEN status = 'loaded' THEN coalesce(opening, 0)
        + sum(if(transaction_type = 'Deposit', amount, -amount))
            OVER (PARTITION BY status, account_id ORDER BY line_id)
    END::DECIMAL(25, 2) AS post_transaction_balance
FROM checked LEFT JOIN openings ON holder IS NOT DISTINCT FROM account_id
