"""Prepare a document table for training: filter, deduplicate, clean and pack.

Each stage takes the session, the documents that the stage before kept and the folder of
the tables. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyframes.llm.decontamination import find_benchmark_passages
from keyframes.llm.near_duplicates import group_near_duplicates
from keyframes.llm.packing import pack_documents
from keyframes.llm.quality import score_quality
from keyframes.llm.queries import LEAST_QUALITY, WORD_PIECES, quality_model, tokenizer_file
from keyframes.llm.secrets import find_secrets
from keyframes.llm.spans import replace_spans
from keyframes.llm.storage import numbered, stored
from keyframes.llm.word_pieces import read_definition

SECRET_MARK = "[secret]"


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``docs`` already has such a column."""
    while name.lower() in (c.lower() for c in docs.columns):
        name = f"_{name}"
    return name


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the text of column ``text`` in place of its own."""
    columns = [c for c in docs.columns if c != text]
    docs = docs.withColumn("text", F.col(text))
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects. A null text is judged as an empty one."""
    score = _unused(docs, "score")
    scored = score_quality(docs, quality_model(spark, docs, sf_dir), out_col=score)
    return scored.where(F.col(score) >= LEAST_QUALITY).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Of rows that share that id, one stays. A row without an id stays only if its whole
    group has none.
    """
    row, key = _unused(docs, "row"), _unused(docs, "key")
    rows = numbered(docs, row)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    groups = group_near_duplicates(rows.select(rank.alias(key), "text"), id_col=key, unique_ids=True)
    gone = groups.where("NOT kept").select(F.col(key)["row"].alias(row))
    return rows.join(gone, row, "left_anti").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts; the rest of each document stays."""
    found, text = _unused(docs, "found"), _unused(docs, "cleaned")
    searched = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), out_col=found)
    cleaned = searched.withColumn(text, replace_spans(F.col("text"), F.col(found)["spans"])).drop(found)
    return _with_text(cleaned, text)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    found, text = _unused(docs, "secrets"), _unused(docs, "cleaned")
    searched = find_secrets(docs, out_col=found)
    cleaned = searched.withColumn(text, replace_spans(F.col("text"), F.col(found), SECRET_MARK)).drop(found)
    return _with_text(cleaned, text)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences: one row for each piece."""
    return pack_documents(docs, read_definition(tokenizer_file(WORD_PIECES)))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to what the one before wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
