"""From raw documents to token files of training data, in five stages.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps, with
their columns unchanged; the last returns what it wrote. Between stages the
documents are written as Parquet and read back, so a lost executor or a stop costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, mixing, near_duplicates, quality_votes, token_files
from tillroll.llm.queries import END_ID, table, tokenizer_path
from tillroll.session import new_work_dir

#: A document stays if its score for good quality reaches this.
LEAST_QUALITY = 0.5


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    model = quality_votes.fit_quality_votes(docs, table(spark, root, "labels"))
    return quality_votes.score_quality(docs, model, "_score").where(F.col("_score") >= LEAST_QUALITY).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, and one row of each id."""
    groups = near_duplicates.near_duplicate_groups(docs)
    first = docs.join(groups.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti")
    # Rows without an id are documents of their own.
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return first.withColumn("_unnamed", unnamed).dropDuplicates(["doc_id", "_unnamed"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    found = decontamination.with_benchmark_matches(docs, table(spark, root, "benchmark"), column="_matches")
    return found.where(F.size("_matches") == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats and leaves out documents until each source has its share of words."""
    return mixing.mixed_documents(docs, mixing.plan_mix(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Writes token files and returns each document's place in them."""
    path = new_work_dir(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, tokenizer_path(), END_ID)
    return token_files.document_tokens(token_files.read_token_files(spark, path))


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Runs all stages over the ``documents`` table under ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
