"""Jobs over a folder of tables (``documents.parquet``, ``pages.parquet`` and so on).

Each takes (spark, source folder) and returns one DataFrame. Tokenizer files lie in the folder
that the environment variable ``TOKENIZER_DIR`` names, or the one passed as ``tokenizers``.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.bpe import encode_texts, vocabulary
from skyledger.llm.decontamination import benchmark_passages
from skyledger.llm.likelihood import score_texts
from skyledger.llm.line_dedup import remove_repeated_lines
from skyledger.llm.near_duplicates import near_duplicate_groups
from skyledger.llm.neighbours import nearest_neighbours
from skyledger.llm.packing import pack_documents
from skyledger.llm.quality import fit_quality, quality_score
from skyledger.llm.repetition import repetition_rules
from skyledger.llm.token_counts import count_tokens
from skyledger.llm.url_filters import judge_urls, url_host

GOOD = 0.7


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_remainder(key: Column, divisor: int) -> Column:
    """A number from 0 to ``divisor`` - 1 by the CRC of the id as text, to set rows apart."""
    return F.crc32(key.cast("string").cast("binary")) % divisor


def tokenized_round_trip(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them, to compare corpora."""
    path = tokenizer_file("word_bpe_49k.json", tokenizers)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary(path)
        numbers = {i: str(i) for i in tokens.tokens}
        for batch in batches:
            ids = [x.as_py() for x in batch.column(1)]
            columns = [
                batch.column(0),
                pa.array([len(x) for x in ids], pa.int64()),
                pa.array([hashlib.sha256(" ".join(map(numbers.__getitem__, x)).encode()).hexdigest() for x in ids]),
                pa.array([hashlib.sha256(tokens.decode(x).encode()).hexdigest() for x in ids]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    encoded = encode_texts(table(spark, source, "documents"), path)
    return encoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Every document's quality score, learned from three quarters of the labelled ones."""
    docs, labels = table(spark, source, "documents"), table(spark, source, "labels")
    network = fit_quality(docs, labels.where(id_remainder(F.col("doc_id"), 4) != 2))
    held_out = F.coalesce(id_remainder(F.col("doc_id"), 4) == 2, F.lit(False))
    scored = docs.select("doc_id", quality_score(docs["text"], network).alias("score"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def packed_pieces(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies after packing, with a checksum of its ids."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            data = memoryview(ids.values.cast(pa.int32()).to_numpy().tobytes())
            bounds = ids.offsets.to_pylist()
            sums = pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(bounds, bounds[1:])], pa.int64())
            kept = [batch.column(name) for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id")]
            yield pa.RecordBatch.from_arrays([*kept, sums], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "ids_crc32"])

    packed = pack_documents(table(spark, source, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))
    summed = packed.mapInArrow(checksum, "doc_id long, start long, length long, doc_tokens long, sequence_id long, ids_crc32 long")
    return summed.withColumn("offset", F.lit(0).cast("long"))


def document_token_counts(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's number of greedy word pieces, to plan token budgets."""
    return count_tokens(table(spark, source, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))


def document_repetition(spark: SparkSession, source: str) -> DataFrame:
    """Every document's repetition measures, and whether the rules keep it."""
    return repetition_rules(table(spark, source, "documents"))


def near_duplicate_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every document's group of near copies, named by its smallest id."""
    return near_duplicate_groups(table(spark, source, "documents"))


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Every document's text without the lines that nearly repeat an earlier line of the corpus."""
    docs = table(spark, source, "documents")
    cleaned = remove_repeated_lines(docs.select("doc_id", "text"))
    return cleaned.select("doc_id", "text", F.length("text").alias("n_chars"))


def document_likelihood(spark: SparkSession, source: str) -> DataFrame:
    """Every document's log10 probability, learned from six sevenths of the corpus."""
    docs = table(spark, source, "documents")
    scored = score_texts(docs, id_remainder(docs["doc_id"], 7) != 2)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


UNWANTED_HOSTS = "(^|[.-])(adult|ads|casino|pills|bets|spam)([.-]|$)"
BLOCK_RULES, ALLOW_RULES = ("net/", "example.com/de/"), ("example.net/en/", "org/fr/")


def page_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Whether each page may be used, by rules and by a list of the hosts with unwanted names."""
    pages = table(spark, source, "pages")
    hosts = pages.select(url_host(pages["url"]).alias("key")).distinct()
    return judge_urls(pages, hosts.where(F.col("key").rlike(UNWANTED_HOSTS)), BLOCK_RULES, ALLOW_RULES)


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, to watch how crowded the space is."""
    vectors = table(spark, source, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """Which benchmark items every document repeats, and how many of its words lie in their passages."""
    found = benchmark_passages(table(spark, source, "documents"), table(spark, source, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )
