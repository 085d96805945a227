-- Per address, the account state at its highest block (ties: higher balance_hex, then tx_count).
WITH typed_states AS (
    SELECT lower(address) AS address, fetched_at,
        CASE WHEN regexp_full_match(blockNumber, '0x[0-9a-fA-F]+|[0-9]+') THEN try_cast(blockNumber AS BIGINT) END AS block_number,
        CASE WHEN regexp_full_match(balance, '0x[0-9a-fA-F]+') THEN CASE WHEN try_cast(balance AS UHUGEINT) < 100000000000000000000000000000000000000 THEN CAST(try_cast(balance AS UHUGEINT) AS DECIMAL(38,0)) END WHEN regexp_full_match(balance, '[0-9]+') THEN try_cast(balance AS DECIMAL(38,0)) END AS balance,
        CASE WHEN regexp_full_match(balance, '0x[0-9a-fA-F]+') THEN CASE WHEN length(ltrim(lower(substr(balance, 3)), '0')) <= 64 THEN '0x' || lpad(ltrim(lower(substr(balance, 3)), '0'), 64, '0') END WHEN regexp_full_match(balance, '[0-9]+') THEN '0x' || lpad(lower(to_hex(try_cast(balance AS UHUGEINT))), 64, '0') END AS balance_hex,
        CASE WHEN regexp_full_match(transactionCount, '0x[0-9a-fA-F]+|[0-9]+') THEN try_cast(transactionCount AS BIGINT) END AS tx_count
    FROM node_balances
    WHERE regexp_full_match(address, '0x[0-9a-fA-F]{40}')
),
account_states AS (
    SELECT address, block_number, struct_extract(min({'o': fetched_at, 'v': balance}) FILTER (WHERE balance IS NOT NULL), 'v') AS balance, struct_extract(min({'o': fetched_at, 'v': balance_hex}) FILTER (WHERE balance_hex IS NOT NULL), 'v') AS balance_hex, struct_extract(min({'o': fetched_at, 'v': tx_count}) FILTER (WHERE tx_count IS NOT NULL), 'v') AS tx_count
    FROM typed_states WHERE block_number IS NOT NULL
    GROUP BY address, block_number
),
latest_states AS (
    SELECT address, balance, balance_hex, tx_count, block_number AS balance_block FROM (
        SELECT *, row_number() OVER (PARTITION BY address
            ORDER BY block_number DESC, balance_hex DESC NULLS LAST, tx_count DESC NULLS LAST) AS pick
        FROM account_states
    ) WHERE pick = 1
)
SELECT address, balance, balance_hex, tx_count, balance_block FROM latest_states
