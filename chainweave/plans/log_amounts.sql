-- The first 32-byte word of each log's data as an exact amount; empty data is 0.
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
),
log_rows AS (SELECT tx_hash, block_hash AS r_block_hash, unnest(logs) AS l FROM receipts),
words AS (
    SELECT coalesce(lower(l.blockHash), r_block_hash) AS block_hash, CASE WHEN regexp_full_match(l.logIndex, '0x[0-9a-fA-F]+|[0-9]+') THEN try_cast(l.logIndex AS BIGINT) END AS log_index,
        CASE WHEN lower(l."data") = '0x' THEN repeat('0', 64)
             WHEN length(l."data") >= 66 AND regexp_full_match(substr(lower(l."data"), 3, 64), '[0-9a-f]{64}')
             THEN substr(lower(l."data"), 3, 64) END AS word_hex,
        lower(l.address) AS emitter, list_transform(l.topics, lambda x: lower(x)) AS topics
    FROM log_rows
),
amounts AS (
    SELECT block_hash, log_index, word_hex, emitter, topics,
        CASE WHEN word_hex IS NOT NULL THEN CASE WHEN ltrim(word_hex, '0') = '' THEN '0' WHEN length(ltrim(word_hex, '0')) <= 32 THEN CAST(try_cast('0x' || ltrim(word_hex, '0') AS UHUGEINT) AS VARCHAR) WHEN length(ltrim(word_hex, '0')) <= 64 THEN CAST(list_reduce(range(128), lambda acc, i: acc + acc, CAST(CAST(try_cast('0x' || substr(ltrim(word_hex, '0'), 1, length(ltrim(word_hex, '0')) - 32) AS UHUGEINT) AS VARCHAR) AS BIGNUM)) + CAST(CAST(try_cast('0x' || right(ltrim(word_hex, '0'), 32) AS UHUGEINT) AS VARCHAR) AS BIGNUM) AS VARCHAR) END END AS amount
    FROM words
)
SELECT block_hash, log_index, word_hex, amount,
    CASE WHEN length(amount) <= 38 THEN CAST(amount AS DECIMAL(38,0)) END AS amount_dec
FROM amounts
