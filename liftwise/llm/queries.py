"""One function per job over the corpus tables, each taking a session and their folder."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.llm import (
    bpe,
    jaccard_join,
    language,
    line_templates,
    merkle,
    phrases,
    quality,
    simhash,
    string_tiling,
    suffix_tree,
    toxicity,
    warc,
)
from liftwise.llm.text import fold
from liftwise.session import new_output_dir


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def ranks_path() -> str:
    """The byte-level vocabulary in the folder that `TOKENIZER_DIR` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests stand for the ids and the bytes."""
    encoded = bpe.encode_texts(table(spark, base_dir, "documents").select("doc_id", "text"), ranks_path()).drop("text")
    return bpe.decode_ids(encoded, ranks_path()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        bpe.ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds of five."""
    docs, held_out = table(spark, base_dir, "documents"), fold(5) == 0
    model = toxicity.fit_toxicity(docs, table(spark, base_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def lines_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that recur in others, and how many lines were cut."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", F.size(F.split("text", "\n")).alias("lines"))
    cut = line_templates.drop_recurring_lines(docs)
    left = F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n")))
    return cut.select("doc_id", "text", F.greatest(F.lit(0), F.col("lines") - left).alias("lines_removed"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suffix-tree and token-frequency scores of every document, learned from six folds of seven."""
    return suffix_tree.score_texts(table(spark, base_dir, "documents"), fold(7) != 2)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most three differing bits."""
    return simhash.near_duplicates(table(spark, base_dir, "documents"), shingle=3, radius=3)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three folds of four."""
    docs, held_out = table(spark, base_dir, "documents"), fold(4) == 2
    model = language.fit_languages(docs.where(~held_out))
    return language.label_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = table(spark, base_dir, "documents")
    return quality.judge_quality(docs.select("doc_id", "text"), quality.fit_quality(docs, table(spark, base_dir, "labels"))).drop("text")


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and the share of it that was found."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = string_tiling.find_leaks(docs, table(spark, base_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page as WARC, read the archives back and list the records by page."""
    folder = new_output_dir(spark, "warc")
    warc.write_warc(table(spark, base_dir, "pages"), folder)
    page = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).try_cast("long")
    return warc.read_warc(spark, folder).where("record_type != 'gap'").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hash trees over all documents, by language, and what they tell of altered texts: every third
    document, by its id's checksum, is checked with its capitals lowered."""
    digest = lambda text: merkle.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    altered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaf = digest(F.col("text"))
    docs = table(spark, base_dir, "documents").select("doc_id", "lang", leaf.alias("leaf"), F.when(fold(3) == 0, digest(altered)).alias("altered"))
    proved = merkle.manifest(docs, "doc_id", "lang", "leaf")
    return proved.select(
        "doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("path")).alias("proof_sha256"),
        merkle.folded(F.coalesce("altered", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.mine_phrases(table(spark, base_dir, "documents"), min_count=30, keep=2000)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group of every document whose five-word shingles agree with others' to 80 percent or more."""
    return jaccard_join.similar_documents(table(spark, base_dir, "documents"), shingle=5, percent=80)
