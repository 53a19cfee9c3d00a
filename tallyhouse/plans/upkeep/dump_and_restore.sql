-- What exports.dump_and_restore returns, in DuckDB SQL over the input tables.
WITH cells AS (
    SELECT 'dim_branches' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_branches)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customers)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_accounts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_accounts)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_transactions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_transactions)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.column_name) AS total_rows,
    total_rows - count(value) AS null_rows,
    count(DISTINCT value) AS distinct_values, 0::BIGINT AS changed_rows
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('dim_branches', 'dim_customers', 'dim_accounts', 'fact_transactions')
GROUP BY table_name, column_name
