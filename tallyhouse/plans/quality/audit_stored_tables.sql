-- What stored.audit_stored_tables returns, in DuckDB SQL over the input tables.
WITH dim_date AS (
    SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date, year(d) AS year,
        quarter(d) AS quarter, month(d) AS month, monthname(d) AS month_name,
        dayname(d) AS day_of_week, isodow(d) >= 6 AS is_weekend
    FROM generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS series (d)
), cells AS (
    SELECT 'dim_branches' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_branches)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customers)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_accounts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_accounts)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_date', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_date)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_transactions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_transactions)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT table_name, column_name, value, count(*) AS row_count FROM cells GROUP BY ALL
), declared (table_name, column_name, rules, max_length, parent) AS (
    VALUES
        ('dim_branches', 'branch_id', ['primary_key'], NULL, NULL),
        ('dim_branches', 'branch_code', ['not_null', 'length', 'unique'], 20, NULL),
        ('dim_branches', 'region', ['not_null', 'length'], 50, NULL),
        ('dim_branches', 'city', ['not_null', 'length'], 50, NULL),
        ('dim_customers', 'customer_id', ['primary_key'], NULL, NULL),
        ('dim_customers', 'full_name', ['not_null', 'length'], 100, NULL),
        ('dim_customers', 'email', ['not_null', 'length', 'unique'], 150, NULL),
        ('dim_customers', 'risk_tier', ['length'], 20, NULL),
        ('dim_accounts', 'account_id', ['primary_key'], NULL, NULL),
        ('dim_accounts', 'customer_id', ['foreign_key'], NULL, 'dim_customers'),
        ('dim_accounts', 'account_type', ['not_null', 'length'], 30, NULL),
        ('dim_accounts', 'opened_date', ['not_null'], NULL, NULL),
        ('dim_date', 'date_id', ['primary_key'], NULL, NULL),
        ('dim_date', 'full_date', ['not_null'], NULL, NULL),
        ('dim_date', 'year', ['not_null'], NULL, NULL),
        ('dim_date', 'quarter', ['not_null'], NULL, NULL),
        ('dim_date', 'month', ['not_null'], NULL, NULL),
        ('dim_date', 'month_name', ['not_null', 'length'], 20, NULL),
        ('dim_date', 'day_of_week', ['not_null', 'length'], 20, NULL),
        ('dim_date', 'is_weekend', ['not_null'], NULL, NULL),
        ('fact_transactions', 'transaction_id', ['primary_key'], NULL, NULL),
        ('fact_transactions', 'account_id', ['foreign_key'], NULL, 'dim_accounts'),
        ('fact_transactions', 'branch_id', ['foreign_key'], NULL, 'dim_branches'),
        ('fact_transactions', 'date_id', ['foreign_key'], NULL, 'dim_date'),
        ('fact_transactions', 'transaction_type', ['not_null', 'length'], 30, NULL),
        ('fact_transactions', 'amount', ['not_null'], NULL, NULL),
        ('fact_transactions', 'seq', ['not_null'], NULL, NULL)
)
SELECT r.table_name, rule, r.column_name,
    coalesce(sum(c.row_count) FILTER (CASE rule
        WHEN 'primary_key' THEN c.value IS NULL OR c.row_count > 1
        WHEN 'unique' THEN c.value IS NOT NULL AND c.row_count > 1
        WHEN 'not_null' THEN c.value IS NULL
        WHEN 'length' THEN length(rtrim(c.value, ' ')) > max_length
        WHEN 'foreign_key' THEN c.value IS NOT NULL AND p.value IS NULL
    END), 0)::BIGINT AS violations
FROM (SELECT *, unnest(rules) AS rule FROM declared) r
LEFT JOIN counted c ON c.table_name = r.table_name AND c.column_name = r.column_name
LEFT JOIN counted p ON p.table_name = parent AND p.column_name = r.column_name AND p.value = c.value
GROUP BY ALL
