"""The corpus operators over whole tables: each function takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import (
    decontamination, divergence, langid, line_cleaning, mixing, phrase_parsing,
    prefix_trie, reference_factors, sharding, signature_join, surrogates, warc)
from keyflow.session import fresh_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts with their ids; ``row`` carries the columns that the result keeps."""
    return table(spark, tables_dir, "documents").select(F.struct("doc_id").alias("row"), "doc_id", "text")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and from which items."""
    found = decontamination.find_leaks(documents(spark, tables_dir), table(spark, tables_dir, "benchmark"))
    items = F.col("items")
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.plan_mix(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether line cleaning keeps it."""
    return line_cleaning.clean_lines(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "kept_share")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives under the checkpoint folder and list the records read back."""
    folder = fresh_path(spark, "archives")
    manifest = warc.write_archives(table(spark, tables_dir, "pages").select("page_id", "url", "html"), folder)
    return warc.read_archives(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, chosen by id, that no model may learn from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by models that learn from the documents not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = langid.train(docs.where(~held_out(F.col("doc_id"))))
    found = langid.identify(documents(spark, tables_dir), model)
    return found.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in passages of earlier documents, and what is left."""
    return reference_factors.remove_repeated_passages(documents(spark, tables_dir)).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document lie in strings that occurred earlier, and what is left."""
    return phrase_parsing.remove_repeated_strings(documents(spark, tables_dir)).select(
        "row.doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest id."""
    return signature_join.near_duplicates(documents(spark, tables_dir)).select("row.doc_id", "n_shingles", "component_id")


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return surrogates.replace_entities(documents(spark, tables_dir), key="corpus").select("row.doc_id", "entities", F.col("safe_text").alias("text"))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, of 24 with about equal bytes, and its place there."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = table(spark, tables_dir, "documents").select("doc_id", (F.length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    key = F.struct("doc_id", "text_crc32")
    placed = sharding.deal(sized.select(key.alias("row"), key.alias("key"), "size"), 24, fresh_path(spark, "slot-map"))
    return placed.select(
        "row.doc_id", "size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set them apart."""
    return divergence.audit(table(spark, tables_dir, "documents"))


def shared_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning of the conversations, what keeping it once would save, and who ends there."""
    text_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    trie = prefix_trie.build_trie(turns.withColumn("size", text_bytes), conversations)
    return trie.nodes.join(prefix_trie.end_digests(trie.ends), "ending", "left").select(
        F.col("conversation").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
