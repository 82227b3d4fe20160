"""The corpus operators over a folder of tables, with production settings.

Each function takes ``(spark, root)``, where ``root`` holds ``documents``,
``labels``, ``pages`` and ``benchmark``, and returns one result for every row of
the table it is about.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    dataset_manifest,
    decision_list,
    decontamination,
    html_templates,
    lm_scoring,
    mixing,
    near_duplicates,
    quality_votes,
    secret_forest,
    token_alignment,
    token_files,
    toxicity,
)
from tillroll.llm.labelled import in_fold
from tillroll.session import new_work_dir

#: File in the folder TOKENIZER_DIR, and the id that ends a document.
TOKENIZER, END_ID = "word_bpe_49k.json", 2


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by nearest labelled neighbours; a quarter of the labels is held out."""
    documents, held_out = table(spark, root, "documents"), in_fold(F.col("doc_id"), 4, 2)
    model = quality_votes.fit_quality_votes(documents, table(spark, root, "labels").where(~held_out))
    return (quality_votes.score_quality(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stupid-backoff score of every document under the trigrams of all documents."""
    return lm_scoring.score_documents(table(spark, root, "documents"), order=3)


def near_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, exact at a shingle similarity of 0.75."""
    return near_duplicates.near_duplicate_groups(table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page, without what its site's template adds."""
    return html_templates.extract_main_text(table(spark, root, "pages"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document by rules learned from the quality labels."""
    documents = table(spark, root, "documents")
    return decision_list.apply_quality_rules(documents, decision_list.fit_quality_rules(documents, table(spark, root, "labels")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds at least three quarters of a benchmark item, with the item."""
    found = decontamination.with_benchmark_matches(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    return found.select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix at source weights 5, 2, 1 takes."""
    return mixing.plan_mix(table(spark, root, "documents")).report()


def token_output(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token files and reads every document's place, length and checksum back."""
    path = new_work_dir(spark, "tokens")
    token_files.write_token_files(table(spark, root, "documents"), path, tokenizer_path(), END_ID)
    return token_files.document_tokens(token_files.read_token_files(spark, path))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Every string in the documents that could be a secret, and whether the forest takes it for one."""
    return secret_forest.scan_secrets(table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by its most toxic words; a fifth of the labels is held out."""
    documents, held_out = table(spark, root, "documents"), in_fold(F.col("doc_id"), 5, 0)
    model = toxicity.fit_toxicity(documents, table(spark, root, "labels").where(~held_out))
    return (toxicity.score_toxicity(documents.select("doc_id", "text"), model, "score")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def dataset_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Proves every document's place in the dataset, and checks copies that lost their line ends.

    Half of the documents (by a checksum of their id) are compared with a copy
    whose text has no line feeds: ``verified`` tells which copies still give the
    dataset's root.
    """
    def leaf(text: Column) -> Column:
        return dataset_manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)

    text = F.col("text")
    copied = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0) & text.contains("\n")
    rows = table(spark, root, "documents").select(
        F.col("source").alias("tree"), F.col("doc_id").alias("id"), leaf(text).alias("leaf"),
        F.when(copied, leaf(F.replace(text, F.lit("\n"), F.lit("")))).alias("changed"))
    proofs = dataset_manifest.prove_rows(rows.select("tree", "id", "leaf", F.coalesce("changed", "leaf").alias("now")))
    return proofs.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), F.col("folded").alias("folded_root"),
                         (F.col("folded") == F.col("root")).alias("verified"), F.col("copied").alias("n_copied"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level tokenizer and a piece model cut every document, and how usual its pairs of ids are."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
