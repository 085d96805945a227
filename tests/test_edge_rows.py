"""Small made-up rows for cases that landed data rarely has; the expected rows are written by hand."""

from datetime import datetime

from chainweave.operators.addresses import first_seen_addresses
from chainweave.operators.ledgers import replay_blob_retries
from chainweave.operators.reports import label_forks
from chainweave.operators.topics import route_topics
from chainweave.plans.jobs import rebuild_from_topics, rebuilt_table


def test_only_whole_json_objects_are_routed(spark):
    values = ['{"hash":"0x1"}', ' {"hash":"0x1", "n": {"a": [1]}} ', '{"hash":"0x1"} trailing', "{'hash':'0x1'}", '{"a":1},{"b":2}', '{"hash":', "[]", "5", "null", "", None]
    rows = [("Block", 0, i, v) for i, v in enumerate(values)] + [("Unheard", 1, 0, "{}")]
    messages = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, value string")
    got = {(r["kafka_partition"], r["kafka_offset"]): (r["route"], r["reason"]) for r in route_topics(messages).collect()}
    good = {(0, 0), (0, 1)}
    expected = {(0, i): ("Block", None) if (0, i) in good else ("rejected", "bad_payload") for i in range(len(values))}
    assert got == expected | {(1, 0): ("rejected", "unknown_topic")}


def test_a_landed_blob_without_commitment_is_found(spark):
    retries = spark.createDataFrame([(1, "blob", 7, "0"), (2, "blob", 7, "1")], "entry_id long, data_type string, block_or_slot long, record_id string")
    blobs = spark.createDataFrame([(7, 0, None)], "slot long, blob_index long, kzg_commitment string")
    assert sorted(map(tuple, replay_blob_retries(retries, blobs).collect())) == [(7, 0, True, None), (7, 1, False, None)]


def test_an_unreadable_block_is_not_the_first(spark):
    schema = "address string, block_number long, tx_index long, role string, tx_hash string"
    seen = spark.createDataFrame([("0xa", None, 0, "recipient", "0x1"), ("0xa", 5, 3, "recipient", "0x2")], schema)
    created = spark.createDataFrame([], "contract_address string, block_number long, tx_index long, tx_hash string")
    assert [tuple(r) for r in first_seen_addresses(seen, created).collect()] == [("0xa", 5, "0x2", "recipient")]


def test_forks_cover_heights_up_to_the_next(spark):
    blocks = spark.createDataFrame([("0x1", 1), ("0x2", 10), ("0x3", 25), ("0x4", None)], "block_hash string, block_number long")
    forks = spark.createDataFrame([("m", "one", 10), ("m", "two", 20), ("m", "later", None), ("t", "none", None)], "chain string, fork_name string, height long")
    got = {(r["block_hash"], r["chain"]): r["fork_name"] for r in label_forks(blocks, forks).collect()}
    named = {("0x2", "m"): "one", ("0x3", "m"): "two"}
    assert got == {(b, c): named.get((b, c)) for b in ("0x1", "0x2", "0x3", "0x4") for c in ("m", "t")}


def test_a_rebuild_is_read_only_once_complete(spark, tmp_path):
    schema = "topic string, kafka_partition int, kafka_offset long, value string, ingest_ts timestamp"

    def log(*hashes):
        # Made up for the test: blocks with nothing but a hash.
        return spark.createDataFrame([("Block", 0, i, f'{{"hash":"{h}"}}', datetime(2024, 1, 1)) for i, h in enumerate(hashes)], schema)

    folder = str(tmp_path)
    rebuild_from_topics(spark, log("0x1", "0x2"), folder)
    keys = rebuild_from_topics(spark, log("0x2", "0x3"), folder)
    assert sorted(map(tuple, keys.collect())) == [("Block", "0x2"), ("Block", "0x3")]
    # A later rebuild that wrote one table and then died.
    spark.createDataFrame([("0x9",)], "block_hash string").write.parquet(f"{folder}/generation={2**62}/blocks")
    assert sorted(r["block_hash"] for r in rebuilt_table(spark, folder, "blocks").collect()) == ["0x2", "0x3"]
