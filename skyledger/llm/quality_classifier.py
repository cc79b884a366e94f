"""Score document quality with a byte-level convolutional network trained on labelled documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.byte_network import ByteNetwork, fit_network
from skyledger.llm.corpus import (
    held_out,
    read_corpus_table,
    materialize,
    make_text_udf,
    select_texts,
)
from skyledger.operators.frames import aggregate, project

THRESHOLD = 0.7
SAMPLE_ROWS = 8192
SAMPLE_BYTES = 32 << 20

_BATCH_BYTES = 256 << 10


def sample_training_data(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Return the full `text` and `label` of the labelled documents with the lowest doc_id hashes.

    Samples at most `max_rows` documents, then drops the longest until the texts fit in `max_bytes`. Labels other than
    0 or 1 and labels with a null doc_id are ignored. Multiple labels for the same document are averaged.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    sampled = (
        aggregate(valid_labels, "doc_id", label="avg(quality)")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    examples = select_texts(documents).join(F.broadcast(sampled), "doc_id").distinct()
    examples = materialize(
        project(examples, "*", n_bytes="octet_length(text)"), "quality-examples"
    )
    sizes = (
        examples.select("n_bytes")
        .orderBy("n_bytes")
        .limit(max_rows)
        .toArrow()["n_bytes"]
        .to_numpy()
    )
    sizes_in_budget = sizes[sizes.cumsum(dtype="int64") <= max_bytes]
    eligible = examples.filter(F.col("n_bytes") <= int(sizes_in_budget.max(initial=0)))
    return (
        eligible.orderBy("n_bytes", "doc_id", "text")
        .limit(len(sizes_in_budget))
        .select("text", "label")
        .toArrow()
    )


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    steps: int = 400,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network to predict `labels.quality` from text, on a sample capped by `sample_rows` and `sample_bytes`.

    Training is deterministic regardless of partitioning. If no documents are labelled, the network scores every text
    0.75, so filtering at the default threshold keeps all rows.
    """
    sample = sample_training_data(documents, labels, sample_rows, sample_bytes)
    return fit_network(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), steps, seed
    )


def score_quality(
    documents: DataFrame, network: ByteNetwork, output_col: str = "score"
) -> DataFrame:
    """All rows and columns, with the probability that the whole text is of good quality. Nothing is shuffled.

    A null text scores like an empty one, and equal texts score alike. A column already named `into` is replaced.
    """
    score_udf = make_text_udf(
        lambda texts: pa.array(network.probabilities(texts)), "double", _BATCH_BYTES
    )
    return documents.withColumn(output_col, score_udf("text"))


def filter_by_quality(
    documents: DataFrame, network: ByteNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, with their columns unchanged."""
    scored = score_quality(
        documents.select("text", F.struct("*").alias("document")), network
    )
    return scored.filter(F.col("score") >= threshold).select("document.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier with one of four folds held out, then score all documents."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = held_out(folds=4, fold=2)
    network = train_quality_classifier(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    scored = score_quality(select_texts(documents), network)
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
