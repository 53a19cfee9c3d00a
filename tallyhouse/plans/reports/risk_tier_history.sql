-- What tiers.risk_tier_history returns, in DuckDB SQL over the input tables.
WITH entries AS (
    SELECT customer_id, risk_tier, NULL::TIMESTAMP AS valid_from, NULL::BIGINT AS line_id
    FROM dim_customers
    UNION ALL
    SELECT customer_id, s.risk_tier, received_at, line_id
    FROM dim_customers JOIN stg_customers s USING (email)
), changes AS (
    SELECT *
    FROM entries
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST, line_id)
    QUALIFY valid_from IS NULL OR risk_tier IS DISTINCT FROM lag(risk_tier) OVER in_time
)
SELECT customer_id, (row_number() OVER in_time)::INT AS version, risk_tier, valid_from,
    lead(valid_from) OVER in_time AS valid_to,
    lead(valid_from) OVER in_time IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST, line_id)
