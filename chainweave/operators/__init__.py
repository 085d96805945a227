"""DataFrame-to-DataFrame operators: entities, addresses, ledgers, lookups, loads, topics and reports."""
