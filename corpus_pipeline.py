"""Turn raw documents into packed training sequences: rule and classifier filtering, deduplication and packing.

Each stage takes (spark, docs, sf_dir), where `docs` is the previous stage's output and `sf_dir` is the directory
of the corpus tables. Every stage except the last returns documents.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.corpus import read_corpus_table, materialize
from skyledger.llm.jaccard_join import drop_near_duplicates
from skyledger.llm.packing import pack_documents
from skyledger.llm.quality_classifier import filter_by_quality, train_quality_classifier
from skyledger.llm.quality_rules import clean_documents
from skyledger.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, and drop null, short, repetitive and boilerplate-heavy documents."""
    return clean_documents(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a quality classifier on the labeled documents, and drop all documents that score below 0.7.

    If no document is labeled, all are kept.
    """
    return filter_by_quality(
        docs, train_quality_classifier(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows and keep the smallest doc_id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, returning one row per document chunk."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder of the documents and labels tables")
    parser.add_argument(
        "output", help="the new Parquet folder for the layout of the sequences"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
