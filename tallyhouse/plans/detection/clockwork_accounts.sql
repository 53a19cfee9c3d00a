-- What timing.clockwork_accounts returns, in DuckDB SQL over the input tables.
WITH steps AS (
    SELECT account_id, execution_timestamp AS moment,
        lag(execution_timestamp) OVER by_execution AS earlier,
        epoch_us(moment) - epoch_us(earlier) AS gap
    FROM fact_transactions
    WHERE account_id IS NOT NULL AND execution_timestamp IS NOT NULL
    GROUP BY account_id, execution_timestamp
    WINDOW by_execution AS (PARTITION BY account_id ORDER BY execution_timestamp NULLS LAST)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY moment)
        - row_number() OVER (PARTITION BY account_id, gap ORDER BY moment) AS stretch
    FROM steps
    WHERE gap IS NOT NULL
)
SELECT account_id, min(earlier) AS started_at, max(moment) AS ended_at, count(*) + 1 AS beats,
    gap AS gap_microseconds
FROM placed
GROUP BY account_id, gap, stretch
HAVING beats > 3
