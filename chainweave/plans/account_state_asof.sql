-- For each touched address of each block, its newest account state at or before the block.
WITH typed_receipts AS (
    SELECT
        lower(transactionHash) AS tx_hash, fetched_at, logs,
        lower(blockHash) AS block_hash,
        CASE WHEN regexp_full_match(blockNumber, '0x[0-9a-fA-F]+|[0-9]+') THEN try_cast(blockNumber AS BIGINT) END AS block_number,
        CASE WHEN regexp_full_match(transactionIndex, '0x[0-9a-fA-F]+|[0-9]+') THEN try_cast(transactionIndex AS BIGINT) END AS tx_index,
        lower("from") AS from_address,
        lower("to") AS to_address,
        lower(contractAddress) AS contract_address,
        CASE WHEN regexp_full_match(status, '0x[0-9a-fA-F]+|[0-9]+') THEN try_cast(status AS BIGINT) END AS status,
        CASE WHEN regexp_full_match(gasUsed, '0x[0-9a-fA-F]+|[0-9]+') THEN try_cast(gasUsed AS BIGINT) END AS gas_used
    FROM node_receipts
),
receipts AS (
    SELECT
        tx_hash,
        struct_extract(min({'o': fetched_at, 'v': block_hash}) FILTER (WHERE block_hash IS NOT NULL), 'v') AS block_hash,
        struct_extract(min({'o': fetched_at, 'v': block_number}) FILTER (WHERE block_number IS NOT NULL), 'v') AS block_number,
        struct_extract(min({'o': fetched_at, 'v': tx_index}) FILTER (WHERE tx_index IS NOT NULL), 'v') AS tx_index,
        struct_extract(min({'o': fetched_at, 'v': from_address}) FILTER (WHERE from_address IS NOT NULL), 'v') AS from_address,
        struct_extract(min({'o': fetched_at, 'v': to_address}) FILTER (WHERE to_address IS NOT NULL), 'v') AS to_address,
        struct_extract(min({'o': fetched_at, 'v': contract_address}) FILTER (WHERE contract_address IS NOT NULL), 'v') AS contract_address,
        struct_extract(min({'o': fetched_at, 'v': status}) FILTER (WHERE status IS NOT NULL), 'v') AS status,
        struct_extract(min({'o': fetched_at, 'v': gas_used}) FILTER (WHERE gas_used IS NOT NULL), 'v') AS gas_used,
        struct_extract(min({'o': fetched_at, 'e': list_transform(logs, lambda x: x.address), 'l': logs}), 'l') AS logs
    FROM typed_receipts
    GROUP BY tx_hash
), typed_states AS (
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
),
parties AS (
    SELECT block_number, from_address AS address FROM receipts
    UNION ALL SELECT block_number, to_address FROM receipts
    UNION ALL SELECT block_number, lower(l.address) FROM (SELECT block_number, unnest(logs) AS l FROM receipts)
),
touched AS (
    SELECT DISTINCT block_number, address FROM parties
    WHERE address IS NOT NULL AND address <> '0x0000000000000000000000000000000000000000'
)
SELECT t.block_number, t.address, s.block_number AS state_block, s.balance, s.tx_count
FROM touched t ASOF LEFT JOIN account_states s ON t.address = s.address AND t.block_number >= s.block_number
