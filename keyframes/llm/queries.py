"""Corpus jobs over the ``documents`` table and the tables beside it.

Each takes the session and the folder of the tables. Jobs that need a public tokenizer
read it from ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyframes.llm.decontamination import find_benchmark_passages
from keyframes.llm.near_duplicates import group_near_duplicates
from keyframes.llm.packing import pack_documents
from keyframes.llm.quality import AttentionModel, score_quality, train_quality_model
from keyframes.llm.repeated_lines import find_repeats
from keyframes.llm.secrets import KINDS, find_secrets
from keyframes.llm.sharding import assign_shards
from keyframes.llm.token_counts import count_tokens, read_pieces
from keyframes.llm.token_files import read_token_files, write_token_files
from keyframes.llm.toxicity import score_toxicity, train_toxicity_model
from keyframes.llm.word_pieces import read_definition
from keyframes.session import checkpoint_dir, run_id

WORD_PIECES, UNIGRAM_PIECES = "word_bpe_49k.json", "piece_bpe_32k.model"
#: Documents that score less are rejected.
LEAST_QUALITY = 0.3
#: Documents that score as much are taken as toxic.
LEAST_TOXICITY = 0.3


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every text: counts by kind, a digest of the pattern matches, all places."""
    found = find_secrets(_documents(spark, sf_dir).select("doc_id", "text")).select("doc_id", "secrets")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(joined(by_pattern), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = find_benchmark_passages(_documents(spark, sf_dir).select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        "found.spans",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines and sentences of 8 words or more that an earlier document or place already has."""
    return find_repeats(_documents(spark, sf_dir))


def unigram_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The number of unigram tokens in every document."""
    pieces = read_pieces(tokenizer_file(UNIGRAM_PIECES, tokenizer_dir))
    return count_tokens(_documents(spark, sf_dir).select("doc_id", "text"), pieces).select("doc_id", "tokens.*")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes that keep equal texts together."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = _documents(spark, sf_dir).select(
        "doc_id", "text", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = assign_shards(docs, F.col("size"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a fifth of them, by a hash of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> AttentionModel:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return train_quality_model(docs, labels.where(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the held-out fifth."""
    docs = _documents(spark, sf_dir).select("doc_id", "text")
    scored = score_quality(docs, quality_model(spark, docs, sf_dir)).drop("text")
    accepted = (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", accepted)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labels outside a held-out quarter of the ids."""
    docs = _documents(spark, sf_dir).select("doc_id", "text")
    kept_back = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~kept_back))
    toxic = (F.col("score") >= LEAST_TOXICITY).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", kept_back.alias("held_out"), "score", toxic)


def token_file_contents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to binary files and describe what those files hold."""
    path = f"{checkpoint_dir(spark)}/token-files-{run_id()}"
    write_token_files(_documents(spark, sf_dir), path, read_definition(tokenizer_file(WORD_PIECES, tokenizer_dir)))
    length = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return read_token_files(spark, path).select(F.col("key").alias("doc_id"), "start", length, F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of at most 4096 tokens."""
    packed = pack_documents(_documents(spark, sf_dir), read_definition(tokenizer_file(WORD_PIECES, tokenizer_dir)))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80 % alike."""
    return group_near_duplicates(_documents(spark, sf_dir), words=2)
