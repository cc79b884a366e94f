"""Test network gradients against finite differences, and classifier accuracy on held-out documents."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    chunk_texts,
    fit_network,
)
from skyledger.llm.quality_classifier import (
    filter_by_quality,
    quality_scores,
    score_quality,
    train_quality_classifier,
    sample_training_data,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    document_rows,
    documents,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
    write_corpus,
)


def stutter(seed, n_words):
    """Generate low-quality text by repeating each word four times."""
    return " ".join(
        word for word in prose(seed, n_words // 4).split() for _ in range(4)
    )


def make_labeled_examples(count):
    texts = [(prose if seed % 2 else stutter)(seed, 40) for seed in range(count)]
    return document_rows(texts), [
        {"doc_id": seed, "quality": seed % 2} for seed in range(count)
    ]


@pytest.fixture(scope="module")
def network(spark):
    rows, labels = make_labeled_examples(120)
    rows[0]["text"], rows[1]["text"], rows[2]["text"] = (
        stutter(0, 200_000),
        prose(1, 200_000),
        None,
    )
    return train_quality_classifier(
        with_conflicting_columns(table(spark, rows)),
        table(spark, labels, "labels"),
        steps=150,
    )


@pytest.mark.parametrize("length", [0, 1, 255, 256, 257, 480, 481, 5000])
def test_every_text_window_is_contained_in_a_chunk(length):
    text = prose(length, 2000).replace("ö", "o")[:length]
    inputs, offsets = chunk_texts(pa.array(["before", text, "after"]))
    chunks = [
        bytes(value % 256 for value in chunk if value < 512).decode()
        for chunk in inputs.T[offsets[1] : offsets[2]].tolist()
    ]
    assert (
        all(
            chunk in text and len(chunk) == min(length, CHUNK_BYTES) for chunk in chunks
        )
        and chunks
    )
    assert all(
        any(text[start : start + 32] in chunk for chunk in chunks)
        for start in range(length)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(
            rng.normal(scale=0.1, size=weights.shape)
            for weights in ByteNetwork.untrained(0.5, rng)
        )
    )
    texts = pa.array([prose(1, 100), "", stutter(2, 12)])
    labels = np.array([1, 0, 0])

    def loss(model):
        return -np.log(np.abs(1 - labels - model.probabilities(texts))).mean()

    for name, weights, gradient in zip(
        network._fields, network, network.gradient(texts, labels)
    ):
        step = rng.normal(scale=1e-7, size=weights.shape)
        loss_delta = loss(network._replace(**{name: weights + step})) - loss(
            network._replace(**{name: weights - step})
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_training_steps_do_not_truncate_long_texts(monkeypatch):
    labels_by_text = {
        prose(1, 6000): 1,
        f"{prose(2, 6000)} {stutter(3, 2000)}": 0,
        "": 0,
    }
    batches = []
    original_gradient = ByteNetwork.gradient

    def gradient_spy(network, texts, labels):
        batches.append(dict(zip(texts.cast(pa.binary()).to_pylist(), labels)))
        return original_gradient(network, texts, labels)

    monkeypatch.setattr(ByteNetwork, "gradient", gradient_spy)
    fit_network(
        pa.array(list(labels_by_text)), np.array(list(labels_by_text.values())), steps=3
    )
    assert (
        batches
        == [{text.encode(): label for text, label in labels_by_text.items()}] * 3
    )


def test_low_quality_content_lowers_score_regardless_of_position(spark, network):
    good = prose(900, 20_000)
    bad = stutter(901, 60_000)
    scores = [
        row.score
        for row in score_quality(
            documents(spark, [good, bad, f"{good} {bad}", f"{bad} {good}"]), network
        ).collect()
    ]
    assert scores[0] > 0.9 and max(scores[1:]) < 0.3


def test_scores_edge_case_rows_and_preserves_columns(spark, network):
    docs_df = with_conflicting_columns(
        table(
            spark,
            [
                {"text": text}
                for text in [*EDGE_CASE_TEXTS, stutter(500, 60), prose(501, 60)] * 2
            ],
        )
    )
    scored = score_quality(docs_df, network).collect()
    scores = {row.text: row.score for row in scored}
    assert all(
        0 <= row.score <= 1 and row.score == pytest.approx(scores[row.text])
        for row in scored
    )
    assert scores[None] == pytest.approx(scores[""])
    assert filter_by_quality(docs_df, network).collect() == [
        row for row in docs_df.collect() if scores[row.text] >= 0.7
    ]
    assert score_quality(documents(spark, []), network).collect() == []


def test_training_sample_respects_row_and_byte_limits_and_ignores_invalid_labels(spark):
    docs_df = table(spark, document_rows(["x" * size for size in range(50)]) * 2)
    invalid = [
        {"doc_id": None, "quality": 1},
        {"doc_id": 1, "quality": None},
        {"doc_id": 2, "quality": 7},
    ]
    labels_df = table(
        spark,
        [
            *invalid,
            *(
                {"doc_id": doc_id, "quality": label}
                for doc_id in range(3, 50)
                for label in (0, 1)
            ),
        ],
        "labels",
    )
    assert (
        len(sample_training_data(docs_df, labels_df, max_rows=9, max_bytes=10_000)) == 9
    )
    byte_limited_sample = sample_training_data(
        docs_df, labels_df, max_rows=100, max_bytes=12
    ).to_pylist()
    assert byte_limited_sample == [
        {"text": "x" * size, "label": 0.5} for size in (3, 4, 5)
    ]


def test_keeps_all_documents_without_labels(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    assert filter_by_quality(
        docs_df, train_quality_classifier(docs_df, table(spark, [], "labels"))
    ).count() == len(EDGE_CASE_TEXTS)


def test_scores_are_independent_of_held_out_labels_metadata_and_row_order(
    spark, tmp_path_factory
):
    rows, labels = make_labeled_examples(40)
    flipped_labels = [
        label
        | {
            "quality": label["quality"]
            ^ (crc32(str(label["doc_id"]).encode()) % 4 == 2)
        }
        for label in labels
    ]
    modified_rows = [
        row | {"lang": None, "source": str(row["doc_id"])} for row in reversed(rows)
    ]
    baseline, actual = (
        index_by_id(
            quality_scores(
                spark,
                write_corpus(
                    tmp_path_factory.mktemp("corpus"),
                    documents=doc_rows,
                    labels=label_rows,
                ),
            )
        )
        for doc_rows, label_rows in ((rows, labels), (modified_rows, flipped_labels))
    )
    assert flipped_labels != labels and all(
        baseline[doc_id] == pytest.approx(row) for doc_id, row in actual.items()
    )


def test_meets_recall_thresholds_on_held_out_documents(spark, large_dir):
    actual = index_by_id(quality_scores(spark, large_dir))
    assert all(
        row["held_out"] == (crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in actual.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in actual.values())
    held_out = [
        label
        for label in read_rows(large_dir, "labels")
        if actual[label["doc_id"]]["held_out"]
    ]
    for quality, min_recall in ((1, 0.99), (0, 0.95)):
        hits = [
            actual[label["doc_id"]]["predicted"] == quality
            for label in held_out
            if label["quality"] == quality
        ]
        assert sum(hits) >= min_recall * len(hits)
