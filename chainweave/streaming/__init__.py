"""Structured Streaming jobs over a landing folder.

Landed node responses and the message log arrive as Parquet files in a landing
folder.  Each job reads that folder as a file stream with the table's explicit
raw schema and keeps its tables current:

* entity merges (blocks, transactions, blobs, the slot ledger, address state)
  are checkpointed streaming aggregations in update mode; every micro-batch
  writes the keys it changed to a new ``<table>/batch_id=N/attempt=T`` folder
  and the current table is the newest version of each key (``current_rows``),
  read from the latest ``snapshot`` plus the batches after it;
* the message-log loader drops keys it has loaded before with a stateful
  ``dropDuplicates`` (the seen keys live in the state store), then decodes
  each batch in a ``foreachBatch`` sink; a replayed batch restores the state
  before it and writes a new attempt, and readers keep the latest committed
  attempt of every batch.  Nothing is overwritten or deleted.

No job watermarks on block time: backfilled blocks land long after newer ones
and must never be dropped, so state is kept for every key (use the RocksDB
state store provider at scale).
"""

__all__ = []
