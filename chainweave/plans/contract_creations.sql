-- Deduplicated receipts that name a created contract, failed ones included.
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
)
SELECT tx_hash, contract_address, block_number, from_address, status
FROM receipts WHERE contract_address IS NOT NULL
