"""Corpus jobs. Each applies one operator, with its production settings, to a whole table in ``source_dir``."""

import os
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revspine.defaults import AS_OF
from revspine.llm import bpe, mixing
from revspine.llm.corpus import read_table, text_bytes
from revspine.llm.exact_duplicates import group_exact_duplicates
from revspine.llm.html_text import extract_main_text
from revspine.llm.near_duplicates import cluster_near_duplicates
from revspine.llm.neighbours import search_nearest_neighbours
from revspine.llm.sharding import assign_shards, shard_for_key
from revspine.llm.substrings import deduplicate_substrings
from revspine.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity
from revspine.llm.warc import read_warc, write_warc
from revspine.operators.joins import skew_join
from revspine.workspace import job_folder


def archive_pages(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    captured_on: date = AS_OF,
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return the record metadata."""
    warc_dir = job_folder(spark, output_dir, "warc")
    write_warc(
        read_table(spark, source_dir, "pages"),
        warc_dir,
        datetime.combine(captured_on, time()),
    )
    records = read_warc(spark, warc_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and the number of words sampled into the mix."""
    sizes = mixing.compute_document_sizes(read_table(spark, source_dir, "documents"))
    targets = build_default_targets(sizes)
    sampled_words = (
        mixing.mix_sources(sizes, targets)
        .groupBy("doc_id")
        .agg(F.sum("n_words").alias("taken"))
    )
    doc_stats = skew_join(sizes, targets, ["source"], "inner", match_nulls=True).join(
        sampled_words, "doc_id", "left"
    )
    return doc_stats.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
    )


def tokenize_documents(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    docs = read_table(spark, source_dir, "documents")
    vocabulary = load_default_vocabulary(tokenizer_dir)
    encoded = bpe.encode(
        docs, vocabulary, outputs=["n_tokens", "packed_ids", "decoded"]
    )
    digests = F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)


def shard_documents(
    spark: SparkSession, source_dir: str, shard_count: int = 8
) -> DataFrame:
    """Return each document's shard and slot among equally weighted shards, and its shard if one more were added."""
    content = text_bytes("text")
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key(F.col("doc_id"), [1] * (shard_count + 1))
    return assign_shards(docs, "doc_id", [1] * shard_count).withColumn(
        "grown_shard", shard_after_resize
    )


def search_embeddings(
    spark: SparkSession, source_dir: str, query_every: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return search_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % query_every == 0), embeddings
    )


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity probability and flag, and the upstream classifier's low-quality probability."""
    docs = read_table(spark, source_dir, "documents")
    model = train_default_toxicity_model(docs, read_table(spark, source_dir, "labels"))
    return docs.select("doc_id", model.probabilities().alias("scores")).select(
        "doc_id",
        F.col("scores.toxic").alias("toxicity"),
        (F.col("scores.toxic") > THRESHOLD).alias("is_toxic"),
        F.col("scores.low_quality").alias("low_quality_probability"),
    )


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each page and compute its length in characters."""
    texts = read_table(spark, source_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def find_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.75."""
    return cluster_near_duplicates(read_table(spark, source_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeats of earlier passages of twenty or more words; return word counts and the cleaned text's digest."""
    cleaned = deduplicate_substrings(read_table(spark, source_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def find_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and identify the document to keep in each group."""
    return group_exact_duplicates(read_table(spark, source_dir, "documents"))


JOBS = (
    extract_pages,
    score_toxicity,
    find_exact_duplicates,
    find_near_duplicates,
    remove_repeated_passages,
    mix_documents,
    tokenize_documents,
    shard_documents,
    archive_pages,
    search_embeddings,
)


def build_default_targets(sizes: DataFrame) -> DataFrame:
    """Build source targets by cycling the weights 1, 2, 3 over the sources sorted by name, nulls last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return mixing.with_targets(
        mixing.compute_source_sizes(sizes).withColumn("weight", source_index % 3 + 1)
    )


def train_default_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a classifier chain on two label categories: first low quality, then toxicity."""
    categories = labels.select(
        "doc_id", F.col("quality").eqNullSafe(0).alias("low_quality"), "toxic"
    )
    return train_toxicity(docs, categories, ["low_quality", "toxic"])


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 49,408-token vocabulary from ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return bpe.Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
