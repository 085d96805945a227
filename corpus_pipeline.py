"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes (spark, docs, data_dir) and returns a table that is written to
the shared folder and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainweave.llm.digests import distinct_documents
from chainweave.llm.mixing import mixed_documents
from chainweave.llm.pieces import encode_documents, model_path
from chainweave.llm.shingle_join import Likeness, one_per_group
from chainweave.llm.tables import Workspace, read_table
from chainweave.llm.toxicity import learn_lexicon, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the learned lexicon does not call toxic."""
    lexicon = learn_lexicon(docs, read_table(spark, data_dir, "labels"))
    return without_toxic(docs, lexicon)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word n-grams."""
    return one_per_group(docs, Likeness(5, 80))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the byte span of every piece."""
    return encode_documents(docs, model_path()).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table of ``data_dir``; returns the last one's rows."""
    work = Workspace(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, data_dir))
    return docs
