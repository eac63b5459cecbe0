"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.jobs import GOOD, id_remainder, table, tokenizer_file
from skyledger.llm.line_dedup import remove_repeated_lines
from skyledger.llm.near_duplicates import near_duplicate_groups
from skyledger.llm.packing import pack_documents
from skyledger.llm.quality import fit_quality, quality_score
from skyledger.llm.repetition import LEAST_WORDS, mostly_short_repeats, repeats_itself, repetition_measures
from skyledger.llm.similarity import keep


def keep_good_text(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    labels = table(spark, source, "labels").where(id_remainder(F.col("doc_id"), 4) != 2)
    network = fit_quality(table(spark, source, "documents"), labels)
    return docs.where(quality_score(docs["text"], network) >= GOOD)


def keep_varied_text(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The documents that don't repeat themselves, in long runs or, from ``LEAST_WORDS`` words on, in short ones."""
    measured = docs.select(F.struct(*docs.columns).alias("document"), repetition_measures(docs["text"]).alias("measures"))
    of = measured["measures"]
    repeated = repeats_itself(of) | ((of["n_words"] >= LEAST_WORDS) & mostly_short_repeats(of))
    return measured.where(~repeated).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents, without lines that nearly repeat an earlier line of the corpus."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; rows without an id stay."""
    groups = near_duplicate_groups(docs).where("component_id < doc_id").select(F.col("doc_id").alias("copy_")).distinct()
    return docs.join(groups, docs["doc_id"] == groups["copy_"], "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The token ids of all documents in sequences of power-of-two length."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("quality rules", keep_varied_text),
    ("line dedup", drop_repeated_lines),
    ("n-gram jaccard join", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over the folder's documents, each written to the shared folder for the next."""
    docs = table(spark, source, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, source), name.replace(" ", "-"))
    return docs
