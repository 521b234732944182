"""From raw documents to training data: clean, deduplicate, decontaminate, mix and tokenize.

Every stage takes the documents that the one before it has kept, as files, so a
stage that fails can be run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import decontamination, near_duplicates, quality_rules, source_mixing, token_files
from ledgerflow.session import scratch_path, written_table
from ledgerflow.sources.tables import read_table

#: Training data has no two documents that are this similar, in percent.
SIMILARITY = 80


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs, SIMILARITY)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or thins out each source to its target share, and shuffles."""
    return source_mixing.mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes token files in the shuffled order and lists what they hold."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(docs, path, token_files.default_tokenizer(), by_id=False)
    return token_files.read_token_files(spark, path)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_benchmarks),
    ("source mixing", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; the result lists the tokenized documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
