"""From raw documents to a training mix, in stages that each write what they keep.

Every stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the columns of the document table; the last one returns the mix. ``run``
writes each stage's result as Parquet in the cluster's shared folder and reads
it back for the next, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.decontamination import with_leaks
from cohortlens.llm.expressions import text_of, words_of
from cohortlens.llm.jobs import scratch_dir
from cohortlens.llm.line_cleaning import clean_lines
from cohortlens.llm.mixing import mix_sources
from cohortlens.llm.secrets import find_secrets, redacted
from cohortlens.llm.simhash import drop_near_duplicates
from cohortlens.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """The document columns with another column's text."""
    return docs.withColumn("text", F.col(text)).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and the failing lines of the others."""
    return _with_text(clean_lines(docs).where("kept"), "clean_text")


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs).select(*COLUMNS)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return with_leaks(docs, read_table(spark, data_dir, "benchmark")).where(F.size("leaks") == 0).select(*COLUMNS)


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask the secrets in every document."""
    found = find_secrets(docs, scratch_dir(spark, "secret_ledger"))
    return _with_text(found.withColumn("masked", redacted(F.col("text"), F.col("secrets"))), "masked")


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their target sizes.

    A document that the mix takes twice is there twice, numbered by ``copy``.
    """
    sized = docs.withColumn("size", F.size(words_of(text_of("text"))).cast("long"))
    taken = mix_sources(sized).where("copies > 0")
    return taken.select(*COLUMNS, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the document table and return the mix."""
    root = scratch_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
