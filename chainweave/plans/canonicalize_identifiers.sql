-- Strict and lenient canonical forms of each receipt row's parties and hash.
    SELECT lower(transactionHash) AS row_tx_hash, 'from' AS column_name, "from" AS raw_value,
        CASE WHEN regexp_full_match("from", '0x[0-9a-fA-F]{40}') THEN lower("from") END AS strict,
        CASE WHEN regexp_full_match(regexp_replace("from", '^0[xX]', ''), '[0-9a-fA-F]*') THEN '0x' || lower(CASE WHEN length(regexp_replace("from", '^0[xX]', '')) >= 40
            THEN right(regexp_replace("from", '^0[xX]', ''), 40) ELSE lpad(regexp_replace("from", '^0[xX]', ''), 40, '0') END) END AS lenient
    FROM node_receipts
UNION ALL
    SELECT lower(transactionHash) AS row_tx_hash, 'to' AS column_name, "to" AS raw_value,
        CASE WHEN regexp_full_match("to", '0x[0-9a-fA-F]{40}') THEN lower("to") END AS strict,
        CASE WHEN regexp_full_match(regexp_replace("to", '^0[xX]', ''), '[0-9a-fA-F]*') THEN '0x' || lower(CASE WHEN length(regexp_replace("to", '^0[xX]', '')) >= 40
            THEN right(regexp_replace("to", '^0[xX]', ''), 40) ELSE lpad(regexp_replace("to", '^0[xX]', ''), 40, '0') END) END AS lenient
    FROM node_receipts
UNION ALL
    SELECT lower(transactionHash) AS row_tx_hash, 'transactionHash' AS column_name, transactionHash AS raw_value,
        CASE WHEN regexp_full_match(transactionHash, '0x[0-9a-fA-F]{64}') THEN lower(transactionHash) END AS strict,
        CASE WHEN regexp_full_match(regexp_replace(transactionHash, '^0[xX]', ''), '[0-9a-fA-F]*') THEN '0x' || lower(CASE WHEN length(regexp_replace(transactionHash, '^0[xX]', '')) >= 64
            THEN right(regexp_replace(transactionHash, '^0[xX]', ''), 64) ELSE lpad(regexp_replace(transactionHash, '^0[xX]', ''), 64, '0') END) END AS lenient
    FROM node_receipts
