-- Raw text, exact decoded value and reject reason of four quantities of every landed transaction.
SELECT lower(t.hash) AS tx_hash, 'nonce' AS column_name, t.nonce AS raw_value,
    CASE WHEN regexp_full_match(t.nonce, '0x[0-9a-fA-F]+') THEN CASE WHEN ltrim(lower(substr(t.nonce, 3)), '0') = '' THEN '0' WHEN length(ltrim(lower(substr(t.nonce, 3)), '0')) <= 32 THEN CAST(try_cast('0x' || ltrim(lower(substr(t.nonce, 3)), '0') AS UHUGEINT) AS VARCHAR) WHEN length(ltrim(lower(substr(t.nonce, 3)), '0')) <= 64 THEN CAST(list_reduce(range(128), lambda acc, i: acc + acc, CAST(CAST(try_cast('0x' || substr(ltrim(lower(substr(t.nonce, 3)), '0'), 1, length(ltrim(lower(substr(t.nonce, 3)), '0')) - 32) AS UHUGEINT) AS VARCHAR) AS BIGNUM)) + CAST(CAST(try_cast('0x' || right(ltrim(lower(substr(t.nonce, 3)), '0'), 32) AS UHUGEINT) AS VARCHAR) AS BIGNUM) AS VARCHAR) END WHEN regexp_full_match(t.nonce, '[0-9]+') THEN CASE WHEN ltrim(t.nonce, '0') = '' THEN '0' WHEN length(ltrim(t.nonce, '0')) < 78 OR (length(ltrim(t.nonce, '0')) = 78 AND ltrim(t.nonce, '0') <= '115792089237316195423570985008687907853269984665640564039457584007913129639935') THEN ltrim(t.nonce, '0') END END AS decoded,
    CASE WHEN t.nonce IS NULL THEN NULL WHEN NOT regexp_full_match(t.nonce, '0x[0-9a-fA-F]+|[0-9]+') THEN 'malformed' WHEN regexp_full_match(t.nonce, '0x[0-9a-fA-F]+') AND length(ltrim(lower(substr(t.nonce, 3)), '0')) > 64 THEN 'overflow' WHEN regexp_full_match(t.nonce, '[0-9]+') AND (length(ltrim(t.nonce, '0')) > 78 OR (length(ltrim(t.nonce, '0')) = 78 AND ltrim(t.nonce, '0') > '115792089237316195423570985008687907853269984665640564039457584007913129639935')) THEN 'overflow' END AS reason
FROM (SELECT unnest(transactions) AS t FROM node_blocks)
UNION ALL
SELECT lower(t.hash) AS tx_hash, 'value' AS column_name, t.value AS raw_value,
    CASE WHEN regexp_full_match(t.value, '0x[0-9a-fA-F]+') THEN CASE WHEN ltrim(lower(substr(t.value, 3)), '0') = '' THEN '0' WHEN length(ltrim(lower(substr(t.value, 3)), '0')) <= 32 THEN CAST(try_cast('0x' || ltrim(lower(substr(t.value, 3)), '0') AS UHUGEINT) AS VARCHAR) WHEN length(ltrim(lower(substr(t.value, 3)), '0')) <= 64 THEN CAST(list_reduce(range(128), lambda acc, i: acc + acc, CAST(CAST(try_cast('0x' || substr(ltrim(lower(substr(t.value, 3)), '0'), 1, length(ltrim(lower(substr(t.value, 3)), '0')) - 32) AS UHUGEINT) AS VARCHAR) AS BIGNUM)) + CAST(CAST(try_cast('0x' || right(ltrim(lower(substr(t.value, 3)), '0'), 32) AS UHUGEINT) AS VARCHAR) AS BIGNUM) AS VARCHAR) END WHEN regexp_full_match(t.value, '[0-9]+') THEN CASE WHEN ltrim(t.value, '0') = '' THEN '0' WHEN length(ltrim(t.value, '0')) < 78 OR (length(ltrim(t.value, '0')) = 78 AND ltrim(t.value, '0') <= '115792089237316195423570985008687907853269984665640564039457584007913129639935') THEN ltrim(t.value, '0') END END AS decoded,
    CASE WHEN t.value IS NULL THEN NULL WHEN NOT regexp_full_match(t.value, '0x[0-9a-fA-F]+|[0-9]+') THEN 'malformed' WHEN regexp_full_match(t.value, '0x[0-9a-fA-F]+') AND length(ltrim(lower(substr(t.value, 3)), '0')) > 64 THEN 'overflow' WHEN regexp_full_match(t.value, '[0-9]+') AND (length(ltrim(t.value, '0')) > 78 OR (length(ltrim(t.value, '0')) = 78 AND ltrim(t.value, '0') > '115792089237316195423570985008687907853269984665640564039457584007913129639935')) THEN 'overflow' END AS reason
FROM (SELECT unnest(transactions) AS t FROM node_blocks)
UNION ALL
SELECT lower(t.hash) AS tx_hash, 'gas' AS column_name, t.gas AS raw_value,
    CASE WHEN regexp_full_match(t.gas, '0x[0-9a-fA-F]+') THEN CASE WHEN ltrim(lower(substr(t.gas, 3)), '0') = '' THEN '0' WHEN length(ltrim(lower(substr(t.gas, 3)), '0')) <= 32 THEN CAST(try_cast('0x' || ltrim(lower(substr(t.gas, 3)), '0') AS UHUGEINT) AS VARCHAR) WHEN length(ltrim(lower(substr(t.gas, 3)), '0')) <= 64 THEN CAST(list_reduce(range(128), lambda acc, i: acc + acc, CAST(CAST(try_cast('0x' || substr(ltrim(lower(substr(t.gas, 3)), '0'), 1, length(ltrim(lower(substr(t.gas, 3)), '0')) - 32) AS UHUGEINT) AS VARCHAR) AS BIGNUM)) + CAST(CAST(try_cast('0x' || right(ltrim(lower(substr(t.gas, 3)), '0'), 32) AS UHUGEINT) AS VARCHAR) AS BIGNUM) AS VARCHAR) END WHEN regexp_full_match(t.gas, '[0-9]+') THEN CASE WHEN ltrim(t.gas, '0') = '' THEN '0' WHEN length(ltrim(t.gas, '0')) < 78 OR (length(ltrim(t.gas, '0')) = 78 AND ltrim(t.gas, '0') <= '115792089237316195423570985008687907853269984665640564039457584007913129639935') THEN ltrim(t.gas, '0') END END AS decoded,
    CASE WHEN t.gas IS NULL THEN NULL WHEN NOT regexp_full_match(t.gas, '0x[0-9a-fA-F]+|[0-9]+') THEN 'malformed' WHEN regexp_full_match(t.gas, '0x[0-9a-fA-F]+') AND length(ltrim(lower(substr(t.gas, 3)), '0')) > 64 THEN 'overflow' WHEN regexp_full_match(t.gas, '[0-9]+') AND (length(ltrim(t.gas, '0')) > 78 OR (length(ltrim(t.gas, '0')) = 78 AND ltrim(t.gas, '0') > '115792089237316195423570985008687907853269984665640564039457584007913129639935')) THEN 'overflow' END AS reason
FROM (SELECT unnest(transactions) AS t FROM node_blocks)
UNION ALL
SELECT lower(t.hash) AS tx_hash, 'gas_price' AS column_name, t.gasPrice AS raw_value,
    CASE WHEN regexp_full_match(t.gasPrice, '0x[0-9a-fA-F]+') THEN CASE WHEN ltrim(lower(substr(t.gasPrice, 3)), '0') = '' THEN '0' WHEN length(ltrim(lower(substr(t.gasPrice, 3)), '0')) <= 32 THEN CAST(try_cast('0x' || ltrim(lower(substr(t.gasPrice, 3)), '0') AS UHUGEINT) AS VARCHAR) WHEN length(ltrim(lower(substr(t.gasPrice, 3)), '0')) <= 64 THEN CAST(list_reduce(range(128), lambda acc, i: acc + acc, CAST(CAST(try_cast('0x' || substr(ltrim(lower(substr(t.gasPrice, 3)), '0'), 1, length(ltrim(lower(substr(t.gasPrice, 3)), '0')) - 32) AS UHUGEINT) AS VARCHAR) AS BIGNUM)) + CAST(CAST(try_cast('0x' || right(ltrim(lower(substr(t.gasPrice, 3)), '0'), 32) AS UHUGEINT) AS VARCHAR) AS BIGNUM) AS VARCHAR) END WHEN regexp_full_match(t.gasPrice, '[0-9]+') THEN CASE WHEN ltrim(t.gasPrice, '0') = '' THEN '0' WHEN length(ltrim(t.gasPrice, '0')) < 78 OR (length(ltrim(t.gasPrice, '0')) = 78 AND ltrim(t.gasPrice, '0') <= '115792089237316195423570985008687907853269984665640564039457584007913129639935') THEN ltrim(t.gasPrice, '0') END END AS decoded,
    CASE WHEN t.gasPrice IS NULL THEN NULL WHEN NOT regexp_full_match(t.gasPrice, '0x[0-9a-fA-F]+|[0-9]+') THEN 'malformed' WHEN regexp_full_match(t.gasPrice, '0x[0-9a-fA-F]+') AND length(ltrim(lower(substr(t.gasPrice, 3)), '0')) > 64 THEN 'overflow' WHEN regexp_full_match(t.gasPrice, '[0-9]+') AND (length(ltrim(t.gasPrice, '0')) > 78 OR (length(ltrim(t.gasPrice, '0')) = 78 AND ltrim(t.gasPrice, '0') > '115792089237316195423570985008687907853269984665640564039457584007913129639935')) THEN 'overflow' END AS reason
FROM (SELECT unnest(transactions) AS t FROM node_blocks)
