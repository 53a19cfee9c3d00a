-- What stored.duplicate_customers returns, in DuckDB SQL over the input tables.
WITH keyed AS (
    SELECT customer_id, translate(
        trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS email_key
    FROM dim_customers
)
SELECT customer_id, email_key,
    min(customer_id) OVER same_key AS kept_customer_id,
    count(*) OVER same_key AS group_size,
    (SELECT count(*) FROM dim_accounts a WHERE a.customer_id = keyed.customer_id) AS accounts
FROM keyed
WINDOW same_key AS (PARTITION BY email_key)
QUALIFY group_size > 1
