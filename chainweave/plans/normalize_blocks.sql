-- Typed block headers, one row per landed row.
SELECT lower(hash) AS block_hash, fetched_at AS row_fetched_at,
    CASE WHEN regexp_full_match(number, '0x[0-9a-fA-F]+|[0-9]+') THEN try_cast(number AS BIGINT) END AS block_number, lower(parentHash) AS parent_hash, CASE WHEN regexp_full_match(timestamp, '0x[0-9a-fA-F]+|[0-9]+') THEN try_cast(timestamp AS BIGINT) END AS block_timestamp,
    lower(miner) AS miner, CASE WHEN regexp_full_match(gasUsed, '0x[0-9a-fA-F]+|[0-9]+') THEN try_cast(gasUsed AS BIGINT) END AS gas_used, CASE WHEN regexp_full_match(baseFeePerGas, '0x[0-9a-fA-F]+') THEN CASE WHEN try_cast(baseFeePerGas AS UHUGEINT) < 100000000000000000000 THEN CAST(try_cast(baseFeePerGas AS UHUGEINT) AS DECIMAL(20,0)) END WHEN regexp_full_match(baseFeePerGas, '[0-9]+') THEN try_cast(baseFeePerGas AS DECIMAL(20,0)) END AS base_fee_per_gas,
    list_transform(uncles, lambda u: lower(u)) AS uncles, CAST(coalesce(len(transactions), 0) AS BIGINT) AS tx_count
FROM node_blocks
