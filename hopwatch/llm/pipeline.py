"""From raw documents to a training mix, in five stages.

A stage takes the session, the documents so far and the folder of tables, and
returns the documents that go on.  ``run`` writes each stage's result to shared
storage and starts the next one from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopwatch.config import staged, table_path
from hopwatch.llm.decontaminate import find_leaks
from hopwatch.llm.line_dedup import remove_shared_lines
from hopwatch.llm.minhash_dedup import near_duplicates
from hopwatch.llm.mixing import mix_sources
from hopwatch.llm.quality import fit_for_training, score_quality
from hopwatch.llm.text import word_count


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = fit_for_training(spark.read.parquet(table_path(data_dir, "labels")))
    return score_quality(docs, labels).filter("accepted").select(docs.columns)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that earlier ones have; those left without text go."""
    cut = remove_shared_lines(docs).filter((F.col("n_removed") == 0) | (F.trim("text") != ""))
    size = F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(F.length("text"))
    return cut.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).filter("not kept"), "merge")


def keep_clear_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return _without(docs, find_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark"))))


def take_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix itself: a row for each copy of a document, numbered in ``copy``."""
    mixed = mix_sources(docs.withColumn("size", word_count(F.col("text"))))
    copies = F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mixed.select(*docs.columns, F.explode(copies).alias("copy"))


def _without(docs: DataFrame, dropped: DataFrame, *join_hints: str) -> DataFrame:
    ids = staged(dropped.select("doc_id").filter("doc_id is not null").distinct(), "dropped-documents")
    for hint in join_hints:
        ids = ids.hint(hint)
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("quality", keep_good),
    ("shared_lines", cut_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmarks", keep_clear_of_benchmarks),
    ("mix", take_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
