-- What history.merge_ledger_months returns, in DuckDB SQL over the input tables.
WITH days AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series (d)
), ledger AS (
    SELECT *, false AS is_added FROM fact_transactions
    UNION ALL
    SELECT DISTINCT *, true FROM ledger_feed ANTI JOIN fact_transactions USING (transaction_id)
), merged AS (
    SELECT if(full_date IS NULL, 0, date_id // 100) AS month_id,
        count(*) FILTER (NOT is_added) AS stored, count(*) FILTER (is_added) AS added,
        sum(if(transaction_type = 'Deposit', amount, -amount)) AS flow
    FROM ledger LEFT JOIN days USING (date_id)
    GROUP BY ALL
), fed AS (
    SELECT if(full_date IS NULL, 0, date_id // 100) AS month_id, count(*) AS offered
    FROM ledger_feed LEFT JOIN days USING (date_id)
    GROUP BY ALL
)
SELECT month_id, coalesce(stored, 0) AS rows_before, coalesce(added, 0) AS rows_inserted,
    coalesce(offered, 0) - rows_inserted AS rows_skipped,
    rows_before + rows_inserted AS rows_after,
    coalesce(flow, 0)::DECIMAL(25, 2) AS net_flow
FROM merged FULL JOIN fed USING (month_id)
