"""From raw documents to token files: the steps that prepare a training corpus, in order.

Each step takes the documents that the one before kept, and the folder of landed
tables for whatever else it needs.  ``run`` writes the result of every step under
the session's shared folder, so a lost executor never sets it back by more than
one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.llm import jobs
from linkledger.llm.decontaminate import drop_leaked, find_leaks
from linkledger.llm.mixture import apply_mix, mix_sources
from linkledger.llm.quality import keep_good, train_quality
from linkledger.llm.simhash import keep_one, near_duplicates
from linkledger.llm.storage import stored
from linkledger.llm.tokenfiles import write_token_files
from linkledger.sources.workspace import new_work_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality model, learnt from the labelled ones among them, doesn't reject."""
    labels = jobs.table(spark, data_dir, "labels").where(~jobs.is_held_out(F.col("doc_id")))
    return keep_good(docs, train_quality(docs, labels))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one(docs, near_duplicates(docs))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return drop_leaked(docs, find_leaks(docs, jobs.table(spark, data_dir, "benchmark")))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated and left out so that the sources have their target shares."""
    return apply_mix(docs, mix_sources(docs))


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as token files and list what the files hold."""
    tokenizer = jobs.tokenizer_file("word_bpe_49k.json")
    return jobs.token_listing(spark, write_token_files(docs, new_work_dir(spark, "training-corpus"), tokenizer, end_id=jobs.END_ID))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("source mixture", mixed_documents),
    ("token files", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every step to the documents of a landed folder; returns the listing of the token files."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stored(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
