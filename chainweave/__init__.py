"""chainweave: Ethereum chain data as Spark DataFrames.

Landed node responses become typed, deduplicated entity tables; the tables feed
per-address state, completeness ledgers, lookups and reports, in batch and with
Structured Streaming.
"""

__version__ = "0.1.0"
