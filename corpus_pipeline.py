"""Convert raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve their input columns.
"""

import sys
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from revspine.cli import main
from revspine.llm import bpe, mixing
from revspine.llm.corpus import filter_by_doc_ids, read_table
from revspine.llm.exact_duplicates import group_exact_duplicates
from revspine.llm.jobs import (
    build_default_targets,
    train_default_toxicity_model,
    load_default_vocabulary,
)
from revspine.llm.near_duplicates import cluster_near_duplicates
from revspine.llm.toxicity import drop_toxic
from revspine.workspace import Scratch, materialize


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that a classifier chain flags as toxic. Documents with no words are kept.

    The model is trained on the labelled documents in ``sf_dir``, so ``docs`` may be a new, unlabelled crawl.
    """
    model = train_default_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model, ["toxic"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text (null counts as empty), keeping one row with the largest id. Null ids are dropped."""
    return filter_by_doc_ids(docs, group_exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Documents with no words are kept."""
    return filter_by_doc_ids(docs, cluster_near_duplicates(docs).filter("kept"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target source mix, in mix order. Each appears zero to three times."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.select_mixed_documents(
        docs, mixing.mix_sources(sizes, build_default_targets(sizes))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, token count and decoded text for each row. Null text yields no tokens."""
    output_cols = "n_tokens", "token_ids", "decoded"
    return bpe.encode(
        docs, load_default_vocabulary(), keep=["doc_id", "source"], outputs=output_cols
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_targets),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as scratch_stack:
        for stage in upstream_stages:
            # Release each stage's input as soon as its output is fully written.
            with scratch_stack.pop_all():
                docs = scratch_stack.enter_context(Scratch(spark, "corpus")).store(
                    stage(spark, docs, sf_dir)
                )
        return materialize(final_stage(spark, docs, sf_dir), "corpus")


if __name__ == "__main__":
    sys.exit(main(jobs={"run": run}))
