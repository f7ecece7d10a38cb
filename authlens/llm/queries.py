"""Jobs that apply the corpus operators to whole tables: each takes (spark, folder of the tables)."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.llm import dimension_scan
from authlens.llm.bpe import decoded_text, load_tokenizer, token_ids
from authlens.llm.chat import chat_texts
from authlens.llm.decontaminate import find_passages
from authlens.llm.frames import fold, read, shared_path
from authlens.llm.language import fit_languages, identify_languages
from authlens.llm.lexical import ranked_documents
from authlens.llm.manifest import folded, manifest, proof_digest, record_digest
from authlens.llm.ppm import score_documents
from authlens.llm.shards import balanced_shards
from authlens.llm.simhash import near_duplicates
from authlens.llm.topk import top_inner_products
from authlens.llm.toxicity import Lexicon, fit_lexicon, toxicity
from authlens.llm.warc import payload_digest, read_warc, record_number, write_warc

TOKENIZER = "word_bpe_49k.json"
SHARDS = 40


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy of a benchmark item in a document: which words hold it, and how similar they are."""
    found = find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("passages").alias("passage")).select(
        "doc_id", F.col("passage.item").alias("item_id"), "passage.similarity", "passage.first_word", "passage.last_word")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hundredth embedding, the ten others with the highest inner product in fixed point (1/1024)."""
    component = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = read(spark, data_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), component.alias("vector"))
    return top_inner_products(vectors, vectors.where("id % 100 = 0"), 10)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each twentieth embedding, about the 20 others with the largest inner product."""
    vectors = read(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return dimension_scan.nearest_vectors(vectors, vectors.where("id % 20 = 0"), 20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read every record back.

    Lengths and digests of responses are taken from the payloads that were read.
    """
    path = shared_path(spark, "archive")
    write_warc(read(spark, data_dir, "pages"), path, "page_id", "url", "html")
    revisit = F.col("record_type") == "revisit"
    return read_warc(spark, path).select(
        record_number(F.col("record_id")).alias("page_id"),
        F.when(revisit, F.col("headers")["x-payload-length"].cast("long"))
        .otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index("payload_digest", ":", -1))
        .otherwise(payload_digest(F.col("payload"))).alias("payload_digest"),
        "record_type", record_number(F.col("refers_to")).alias("refers_to"))


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All logged conversations that no longer one contains, rendered as training texts."""
    return chat_texts(read(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a fifth of them."""
    docs = read(spark, data_dir, "documents")
    model = fit_languages(docs.where(fold("doc_id") != 0))
    found = docs.select("doc_id", (fold("doc_id") == 0).alias("held_out"), identify_languages(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """The lexicon learned from the labelled documents outside the held-out fifth."""
    labels = read(spark, data_dir, "labels").where(fold("doc_id") != 0).select("doc_id", "toxic")
    return fit_lexicon(read(spark, data_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, and the decision at one half."""
    docs = read(spark, data_dir, "documents")
    scored = docs.select("doc_id", (fold("doc_id") == 0).alias("held_out"),
                         toxicity(docs, toxicity_lexicon(spark, data_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def tokenizer_path() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    docs, tokenizer = read(spark, data_dir, "documents"), load_tokenizer(tokenizer_path())
    coded = docs.select("doc_id", token_ids(docs, tokenizer).alias("ids"))
    decoded = coded.withColumn("decoded", decoded_text(coded, tokenizer, "ids"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model and unigram log probability of every document; a fifth of them is kept out of training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", fold("doc_id") == 1)
    return score_documents(docs, docs.where("not held_out"), keep=("doc_id", "held_out"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, with a gapless slot in each."""
    docs = read(spark, data_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    sized = docs.select("doc_id", "text", size.alias("size"),
                        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"))
    placed = balanced_shards(sized, SHARDS, weight=F.col("size"), group=F.col("text"), row=F.col("doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their shared terms."""
    return ranked_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), 50)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, and how it exposes texts that someone has turned to lower case.

    A third of the documents are checked in their altered form: ``folded_root``
    is the root that follows from what is checked, and ``verified`` tells
    whether that is the root of the manifest.
    """
    def leaf(text: Column) -> Column:
        return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    digests = read(spark, data_dir, "documents").select("doc_id", "lang", leaf(F.col("text")).alias("original"),
                                                        F.when(altered, leaf(lowered)).alias("changed"))
    sealed = manifest(digests, F.col("lang"), F.col("doc_id"), F.col("original"))
    checked = sealed.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                            folded(F.col("path"), F.coalesce("changed", "leaf")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle=3, max_bits=2)
