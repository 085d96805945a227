-- Bad identifiers per table, column and first failing check.
SELECT 'node_receipts' AS table_name, 'from' AS column_name, reason, count(*) AS n FROM (
    SELECT CASE WHEN "from" LIKE '%.eth' THEN 'valid' WHEN NOT starts_with("from", '0x') THEN 'prefix'
        WHEN length("from") - 2 <> 40 THEN 'length'
        WHEN NOT regexp_full_match(substr("from", 3), '[0-9a-fA-F]*') THEN 'digits' ELSE 'valid' END AS reason
    FROM node_receipts WHERE "from" IS NOT NULL
) GROUP BY reason
UNION ALL
SELECT 'node_receipts' AS table_name, 'to' AS column_name, reason, count(*) AS n FROM (
    SELECT CASE WHEN "to" LIKE '%.eth' THEN 'valid' WHEN NOT starts_with("to", '0x') THEN 'prefix'
        WHEN length("to") - 2 <> 40 THEN 'length'
        WHEN NOT regexp_full_match(substr("to", 3), '[0-9a-fA-F]*') THEN 'digits' ELSE 'valid' END AS reason
    FROM node_receipts WHERE "to" IS NOT NULL
) GROUP BY reason
UNION ALL
SELECT 'node_receipts' AS table_name, 'contractAddress' AS column_name, reason, count(*) AS n FROM (
    SELECT CASE WHEN contractAddress LIKE '%.eth' THEN 'valid' WHEN NOT starts_with(contractAddress, '0x') THEN 'prefix'
        WHEN length(contractAddress) - 2 <> 40 THEN 'length'
        WHEN NOT regexp_full_match(substr(contractAddress, 3), '[0-9a-fA-F]*') THEN 'digits' ELSE 'valid' END AS reason
    FROM node_receipts WHERE contractAddress IS NOT NULL
) GROUP BY reason
UNION ALL
SELECT 'node_receipts' AS table_name, 'transactionHash' AS column_name, reason, count(*) AS n FROM (
    SELECT CASE WHEN NOT starts_with(transactionHash, '0x') THEN 'prefix'
        WHEN length(transactionHash) - 2 <> 64 THEN 'length'
        WHEN NOT regexp_full_match(substr(transactionHash, 3), '[0-9a-fA-F]*') THEN 'digits' ELSE 'valid' END AS reason
    FROM node_receipts WHERE transactionHash IS NOT NULL
) GROUP BY reason
UNION ALL
SELECT 'node_balances' AS table_name, 'address' AS column_name, reason, count(*) AS n FROM (
    SELECT CASE WHEN address LIKE '%.eth' THEN 'valid' WHEN NOT starts_with(address, '0x') THEN 'prefix'
        WHEN length(address) - 2 <> 40 THEN 'length'
        WHEN NOT regexp_full_match(substr(address, 3), '[0-9a-fA-F]*') THEN 'digits' ELSE 'valid' END AS reason
    FROM node_balances WHERE address IS NOT NULL
) GROUP BY reason
