"""Prepare documents for language-model training, stage by stage.

Every stage takes (spark, docs, folder of the tables). All but the last return
documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.llm.bpe import load_tokenizer, token_ids
from authlens.llm.decontaminate import find_passages
from authlens.llm.frames import fold, free_name, read, stored
from authlens.llm.language import UNKNOWN, fit_languages, identify_languages
from authlens.llm.queries import tokenizer_path, toxicity_lexicon
from authlens.llm.simhash import fingerprints, near_links
from authlens.llm.toxicity import toxicity
from authlens.operators.components import connected_components


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely harmless than toxic; null and empty texts stay."""
    return docs.where(toxicity(docs, toxicity_lexicon(spark, sf_dir)) < 0.5)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language: those with a letter, hence no null and empty texts."""
    model = fit_languages(read(spark, sf_dir, "documents").where(fold("doc_id") != 0))
    return docs.where(identify_languages(docs, model)["language"] != UNKNOWN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of rows that repeat that id in the group, one stays; other texts with the same
    id have groups of their own. Rows without an id cannot be told apart and stay.
    """
    key = free_name(docs, "_print")
    # Stored, as both the search for groups and the choice of rows read the fingerprints.
    printed = stored(docs.where("doc_id is not null").withColumn(key, fingerprints(F.col("text"), 3)), "fingerprints")
    firsts = stored(printed.groupBy(F.col(key).alias("print")).agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    # Fingerprints name the groups, as an id can belong to several texts.
    groups = connected_components(near_links(firsts.select("print", F.col("print").alias("first_id")), 2))
    kept = (firsts.join(groups, firsts["print"] == groups["node"], "left").groupBy(F.coalesce("component", "print"))
            .agg(F.min(F.struct("first", "print")).alias("kept")).select("kept.*"))
    named = printed.join(kept, (printed["doc_id"] == kept["first"]) & (printed[key] == kept["print"]))
    return named.dropDuplicates(["doc_id", key]).select(*[printed[c] for c in docs.columns]).union(docs.where("doc_id is null"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no copy of a benchmark item; null and empty texts hold none.

    A single word is no copy, even if it is a whole item.
    """
    name = free_name(docs, "_passages")
    found = find_passages(docs, read(spark, sf_dir, "benchmark"), output=name)
    return found.where(~F.exists(name, lambda copy: copy["last_word"] > copy["first_word"])).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids that a model trains on: none for null and empty texts."""
    return docs.withColumn("token_ids", token_ids(docs, load_tokenizer(tokenizer_path())))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents table, each from the stored result of the one before."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
