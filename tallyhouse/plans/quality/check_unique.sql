-- What staged.check_unique returns, in DuckDB SQL over the input tables.
WITH pooled (table_name, column_name, value) AS (
    SELECT 'stg_customers', 'email', email FROM stg_customers
    UNION ALL SELECT 'stg_customers', 'email', email FROM dim_customers
    UNION ALL SELECT 'stg_branches', 'branch_code', branch_code FROM stg_branches
    UNION ALL SELECT 'stg_branches', 'branch_code', branch_code FROM dim_branches
)
SELECT table_name, 'unique' AS rule, column_name, value, count(*) AS violations
FROM pooled
GROUP BY ALL
HAVING count(value) > 1
