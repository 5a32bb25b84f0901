"""From raw documents to a shuffled training mixture, stage by stage.

Each stage takes what the one before it kept.  ``run`` writes every stage's result
to the shared checkpoint folder and goes on from the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raretrace.llm import decontaminate, jobs, language, sharding, simhash
from raretrace.session import discard, saved
from raretrace.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no recognisable language."""
    return language.in_known_language(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return decontaminate.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def target_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source up to its budget; a document that is read twice has two rows."""
    mixed = jobs.mixed_documents(docs)
    return mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def shuffled_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every row a random shard and a slot in it."""
    return sharding.shuffle_into_shards(docs, 24, seed=17)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark", no_benchmark_items),
    ("mixture", target_mixture),
    ("shards", shuffled_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs, before = read_table(spark, data_dir, "documents"), []
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
        discard(*before)
        before = [docs]
    return docs
