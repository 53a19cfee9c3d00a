-- What transfers.transfer_networks returns, in DuckDB SQL over the input tables.
WITH RECURSIVE legs AS (
    SELECT execution_timestamp, amount,
        count(*) FILTER (transaction_type = 'Transfer') AS transfers,
        count(*) FILTER (transaction_type = 'Deposit') AS deposits,
        min(account_id) FILTER (transaction_type = 'Transfer') AS payer,
        min(account_id) FILTER (transaction_type = 'Deposit') AS payee
    FROM fact_transactions
    WHERE account_id IS NOT NULL AND execution_timestamp IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT * FROM legs WHERE transfers = 1 AND deposits = 1 AND payer <> payee
), neighbours AS (
    SELECT payer AS account_id, payee AS neighbour FROM links UNION SELECT payee, payer FROM links
), labels (account_id, network_id) USING KEY (account_id) AS (
    SELECT DISTINCT account_id, account_id FROM neighbours
    UNION ALL
    SELECT neighbour, min(changed.network_id)
    FROM labels changed
    JOIN neighbours USING (account_id)
    JOIN recurring.labels known ON known.account_id = neighbour
    WHERE changed.network_id < known.network_id
    GROUP BY neighbour
), networks AS (
    SELECT network_id, count(*) AS network_links, sum(amount)::DECIMAL(25, 2) AS network_amount
    FROM links JOIN labels ON account_id = payer
    GROUP BY ALL
)
SELECT account_id, network_id, count(*) OVER (PARTITION BY network_id) AS network_accounts,
    network_links, network_amount
FROM labels JOIN networks USING (network_id)
