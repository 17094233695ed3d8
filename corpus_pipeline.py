"""From raw documents to a training mix, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)``. ``run`` writes what a
stage returns to the checkpoint folder and hands it to the next one, so a lost
executor costs one stage at most. All stages but the last return the columns of
their input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import decontamination, langid, mixing, signature_join, surrogates
from keyflow.session import materialize


def _packed(docs: DataFrame) -> DataFrame:
    """Text and id for an operator; ``row`` carries the other columns, whatever their names."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "doc_id", "text", "source")


def _unpacked(done: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The columns of the input with a new text, and its length where there is one."""
    row = F.col("row").withField("n_chars", F.length(text).cast("long")) if "n_chars" in columns else F.col("row")
    return done.select(row.alias("row"), text.alias("text")).select(
        *("text" if c == "text" else F.col("row")[c].alias(c) for c in columns))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that no known language explains."""
    model = langid.train(docs.select("doc_id", "text", "lang"))
    return langid.identify(docs.select(F.struct(*docs.columns).alias("row")), model).where("not rejected").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Rows that are equal in id and text are one document. Null ids sort last, and
    texts that share an id sort by hash.
    """
    slim = docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("key")).alias("row"), "doc_id", "text")
    kept = signature_join.near_duplicates(slim).groupBy(
        "component", F.when(F.col("component").isNull(), F.col("row")).alias("wordless")).agg(F.min("row").alias("kept")).select(
        F.col("kept.doc_id").alias("kept_id"), F.col("kept.key").alias("kept_key"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    return rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key")), "left_semi").dropDuplicates(
        ["id", "key"]).select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.find_leaks(_packed(docs), benchmark)
    return _unpacked(found, decontamination.without_spans(F.col("text"), F.col("spans")), docs.columns)


def without_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return _unpacked(surrogates.replace_entities(_packed(docs), key="corpus"), F.col("safe_text"), docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin the documents of every source to its target; ``copy`` numbers the copies."""
    copies = mixing.emit_copies(mixing.plan_mix(_packed(docs)))
    return copies.select("row", "text", "copy").select(
        *("text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns), F.col("copy").alias("mix_copy"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("private data", without_private_data),
    ("mix", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
