"""Each operator over the tables of a landed folder: documents, pages, labels and benchmark."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.llm.decontaminate import find_leaks
from linkledger.llm.divergence import source_divergence
from linkledger.llm.infill import fill_in_middle, restore_text
from linkledger.llm.linededup import line_bitmaps, line_summary
from linkledger.llm.maintext import extract_main_text
from linkledger.llm.mixture import mix_sources
from linkledger.llm.quality import QualityModel, score_quality, train_quality
from linkledger.llm.rules import judge_documents
from linkledger.llm.simhash import near_duplicates
from linkledger.llm.substrings import remove_spans, repeated_spans
from linkledger.llm.tokencount import count_tokens
from linkledger.llm.tokenfiles import read_token_files, write_token_files
from linkledger.llm.toxicity import score_toxicity, train_toxicity
from linkledger.sources.workspace import new_work_dir

#: The id that ends a document in token files.
END_ID = 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items stand in which documents."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    return near_duplicates(table(spark, data_dir, "documents"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to the largest document that repeats them, and a hash of what stays."""
    docs = table(spark, data_dir, "documents")
    return line_summary(docs, line_bitmaps(docs))


def token_listing(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a folder of token files: where it starts, how many ids it has and their checksum."""
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, then list each document as the files have it."""
    path = new_work_dir(spark, "token-corpus")
    write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=END_ID)
    return token_listing(spark, path)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    return mix_sources(table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article in every web page."""
    return extract_main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are for testing only."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """The quality model learnt from the labels that aren't held out."""
    labels = table(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return train_quality(table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    scored = score_quality(table(spark, data_dir, "documents"), quality_model(spark, data_dir))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes each document loses as parts of passages found elsewhere, and a hash of what stays."""
    docs = table(spark, data_dir, "documents")
    return remove_spans(docs, repeated_spans(docs)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, and whether it overruns a context of 512."""
    return count_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures of every document and whether cleaning by lines keeps it."""
    return judge_documents(table(spark, data_dir, "documents")).drop("clean_text")


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for learning to fill in its middle, with hashes of the output and of the text rebuilt from it."""
    moved = fill_in_middle(table(spark, data_dir, "documents"))
    return moved.select(
        *moved.columns[:-1],
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language stand apart in their words, and the terms that mark each source."""
    return source_divergence(table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from labels outside a fixed fifth of the documents."""
    docs, held_out = table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs, train_toxicity(docs, table(spark, data_dir, "labels").where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
