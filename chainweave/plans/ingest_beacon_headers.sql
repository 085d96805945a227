-- One row per lower-cased header root; flags from its latest response.
WITH header_rows AS (
    SELECT execution_optimistic, finalized, fetched_at, unnest(data) AS d FROM beacon_header_responses
),
latest AS (
    SELECT lower(d.root) AS root,
        max({'o': fetched_at, 'slot': CASE WHEN regexp_full_match(d.header.message.slot, '0x[0-9a-fA-F]+|[0-9]+') THEN try_cast(d.header.message.slot AS BIGINT) END, 'proposer_index': CASE WHEN regexp_full_match(d.header.message.proposer_index, '0x[0-9a-fA-F]+|[0-9]+') THEN try_cast(d.header.message.proposer_index AS BIGINT) END,
             'parent_root': lower(d.header.message.parent_root), 'state_root': lower(d.header.message.state_root),
             'body_root': lower(d.header.message.body_root), 'signature': lower(d.header.signature),
             'canonical': d.canonical, 'execution_optimistic': execution_optimistic, 'finalized': finalized}) AS h
    FROM header_rows GROUP BY 1
)
SELECT root, h.slot, h.proposer_index, h.parent_root, h.state_root, h.body_root, h.canonical,
    h.execution_optimistic, h.finalized
FROM latest
