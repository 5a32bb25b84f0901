"""The corpus jobs: each reads its tables from ``data_dir`` and returns one row per document or finding."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raretrace.llm import (
    decontaminate,
    language,
    mixing,
    packing,
    passages,
    periods,
    pii,
    quality_model,
    quality_rules,
    repeats,
    resampling,
    sharding,
    simhash,
)
from raretrace.sources.tables import read_table


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of them; ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)))
    model = language.fit(docs.where(~F.col("held_out")))
    return language.predict(docs, model, keep=["doc_id", "held_out"])


def _tree() -> tuple[dict[str, Column], dict[str, Column]]:
    """Levels of the mixture, and the weights of their nodes: text length, then language, then source."""
    words = mixing.word_count(F.col("text"))
    domain = F.when(words < 100, "short").when(words < 1000, "article").otherwise("long")
    weight = F.when(F.col("domain") == "short", 0.1).when(F.col("domain") == "article", 0.6).otherwise(0.3)
    return ({"domain": domain, "language": F.col("lang"), "origin": F.col("source")},
            {"domain": weight, "language": F.lit(1.0), "origin": F.lit(1.0)})


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``copies``: as many tokens as now, 10% short texts, 60% articles and 30% long texts.

    Languages weigh the same within a length class, and sources within a language.  No text is read more than twice.
    """
    levels, weights = _tree()
    return mixing.mix(docs, levels, weights, max_epochs=2.0, seed=17)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mixture reads each document that it takes, with the document's place in the tree."""
    levels, _ = _tree()
    return mixed_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[node.alias(name) for name, node in levels.items()],
        mixing.word_count(F.col("text")).alias("n_tokens"), "copies")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly random shard and slot of every document; row counts of the 24 shards differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"))
    return sharding.shuffle_into_shards(docs, 24, seed=17).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its similarity and place."""
    return decontaminate.benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the line-first rules keep it."""
    judged = quality_rules.judge(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "rules.n_words", "rules.word_chars", "rules.n_symbols", "rules.n_dup_lines",
                         "rules.n_repeat_words", "rules.base_failed", "rules.kept")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the fixed formats, and all spans, context's too."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(spans: Column | str, kind: str) -> Column:
        return F.filter(spans, lambda s: s["kind"] == kind)

    found = pii.find(read_table(spark, data_dir, "documents"))
    every = F.concat(*[F.array_sort(of(F.concat("known", "found"), kind)) for kind in pii.KINDS])
    return found.select(
        "doc_id", *[F.size(of("known", kind)).cast("long").alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(every).alias("spans"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left when all strings of 200 bytes that occur twice are removed."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities that a document is good and that it is toxic, and whether to keep it.

    The source of a document is its site, and the language a section of it.
    """
    scored = quality_model.score(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                                 {"site": F.col("source"), "section": F.col("lang")})
    return scored.select("doc_id", "quality", "toxic", ((F.col("quality") >= 0.5) & (F.col("toxic") < 0.5)).alias("kept"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 40 words or more that a document shares with another or repeats, four fifths of the words equal."""
    return passages.shared_passages(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document's tokens stand in training sequences of 1024, longer documents in pieces.

    ``tokenizer_dir`` holds the vocabulary file; by default the environment variable TOKENIZER_DIR names it.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), file.read())
    return packing.place(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document for a benchmark-like collection, and the rank of the tenth that is drawn."""
    return resampling.draws(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeating_stretches(docs: DataFrame) -> DataFrame:
    """Number and digest of the runs of every text, its longest run, and a digest of the text without repetitions."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, length, period = -best["col2"], best["length"], -best["col3"]
    return periods.find_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
