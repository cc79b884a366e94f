"""Test the hidden Markov model against brute-force path enumeration and the language model against token counts."""

import math
import random
from collections import Counter
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import ragged
from skyledger.llm.hidden_markov import (
    SYMBOL_TYPE,
    HiddenMarkov,
    compute_expected_counts,
)
from skyledger.llm.language_model import (
    Tokens,
    language_model_scores,
    train_language_model,
)
from skyledger.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    document_rows,
    documents,
    split_lowercase_words,
    prose,
    read_rows,
    table,
    with_conflicting_columns,
    write_corpus,
)

SEQUENCES = [[0, 3, 1], [], [2], [1, 1, 0, 2, 3], [3, 0, 0]]


@pytest.fixture
def chain():
    rng = np.random.default_rng(5)
    return HiddenMarkov(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3)
    )


def paths_with_probabilities(hmm, symbols):
    for path in product(range(3), repeat=len(symbols)):
        transition_prob = math.prod(
            hmm.transitions[transition] for transition in pairwise(path)
        )
        yield path, hmm.start[list(path[:1])].prod() * transition_prob * math.prod(
            hmm.emissions[pair] for pair in zip(path, symbols)
        )


def test_forward_algorithm_matches_sum_over_all_paths(chain):
    actual = chain.log10_likelihoods(
        np.array(sum(SEQUENCES, [])),
        ragged.lengths_to_offsets(list(map(len, SEQUENCES))),
    )
    assert 10**actual == pytest.approx(
        [
            sum(prob for _, prob in paths_with_probabilities(chain, sequence))
            for sequence in SEQUENCES
        ]
    )


def test_expected_counts_match_brute_force_regardless_of_partitioning(spark, chain):
    expected = np.zeros((3, 1 + 3 + 4))
    for symbols in filter(None, SEQUENCES):
        path_probs = dict(paths_with_probabilities(chain, symbols))
        for path, prob in path_probs.items():
            events = [
                (path[0], 0),
                *((a, 1 + b) for a, b in pairwise(path)),
                *((a, 4 + b) for a, b in zip(path, symbols)),
            ]
            for event in events:
                expected[event] += prob / sum(path_probs.values())
    sequences_df = create_local_df(
        spark,
        (
            {"symbols": np.array(sequence, SYMBOL_TYPE).tobytes()}
            for sequence in SEQUENCES
        ),
        "symbols binary",
    )
    for n_partitions in (1, 3):
        assert compute_expected_counts(
            sequences_df.repartition(n_partitions), chain
        ) == pytest.approx(expected, abs=1e-5)


def assert_counts_and_base_scores(actual, rows):
    tokens = {
        row["doc_id"]: [*split_lowercase_words(row["text"]), None] for row in rows
    }
    held_out = {doc_id for doc_id in tokens if crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    assert actual.keys() == tokens.keys()
    for doc_id, doc_tokens in tokens.items():
        row = actual[doc_id]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (
            doc_id in held_out,
            len(doc_tokens),
            total,
        )
        assert row["n_known"] == sum(token in counts for token in doc_tokens)
        assert row["base_score"] == pytest.approx(
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in doc_tokens
            )
        )
        assert -math.inf < row["score"] < 0


def test_counts_and_scores_edge_case_and_very_long_texts(spark, tmp_path):
    rows = document_rows(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            prose(1, 30_000),
            *(prose(seed, 30) for seed in range(30)),
        ]
    )
    assert_counts_and_base_scores(
        index_by_id(
            language_model_scores(spark, write_corpus(tmp_path, documents=rows))
        ),
        rows,
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    actual = index_by_id(language_model_scores(spark, sample_dir))
    assert_counts_and_base_scores(actual, read_rows(sample_dir))
    beats_baseline = [
        row["score"] > row["base_score"] for row in actual.values() if row["held_out"]
    ]
    assert sum(beats_baseline) > 0.95 * len(beats_baseline)


def test_latent_states_learn_word_cooccurrence(spark):
    rng = random.Random(3)
    vocabularies = [[f"{letter}{number}" for number in range(20)] for letter in "xy"]
    model = train_language_model(
        documents(
            spark,
            [" ".join(rng.choices(vocabularies[n % 2], k=100)) for n in range(400)],
        ),
        n_states=4,
    )
    first, second = (rng.choices(vocabulary, k=50) for vocabulary in vocabularies)
    concatenated = first + second
    interleaved = [word for pair in zip(first, second) for word in pair]
    scores = index_by_id(
        model.score(
            documents(
                spark, [" ".join(concatenated), " ".join(interleaved), prose(1, 100)]
            )
        )
    )
    assert scores[0]["base_score"] == pytest.approx(scores[1]["base_score"])
    assert (
        scores[0]["score"] > scores[0]["base_score"] + 20
        and scores[0]["score"] > scores[1]["score"] + 20
    )
    assert scores[2]["n_known"] == 1 and scores[2]["score"] < scores[1]["score"] - 20


def test_sequence_probabilities_sum_to_one(spark):
    scorer = train_language_model(
        documents(spark, ["a b a", "c", "a"]), n_states=2, passes=1, frequent_words=2
    ).scorer
    known_tokens = Tokens.of(pa.array(["a b c"]))
    n_spelling_classes = len(scorer.class_tokens) - 2
    keys = np.append(known_tokens.keys, np.zeros(n_spelling_classes, np.int64))
    spelling_classes = np.append(
        known_tokens.spelling_classes, np.arange(n_spelling_classes)
    )
    counts = np.append([3, 1, 1, 3], np.zeros(n_spelling_classes))
    token_ids = np.arange(len(keys))

    def compute_probabilities(sequences):
        offsets = np.arange(len(sequences) + 1) * sequences.shape[1]
        return (
            10
            ** scorer.score(
                Tokens(keys, spelling_classes, sequences.ravel(), offsets), counts
            )["score"]
        )

    first_token_probs = compute_probabilities(token_ids[:, None])
    assert first_token_probs.sum() == pytest.approx(1)
    for token in range(5):
        continuations = np.column_stack([np.full(len(keys), token), token_ids])
        assert compute_probabilities(continuations).sum() == pytest.approx(
            first_token_probs[token]
        )


def test_all_tokens_are_unknown_without_training_data(spark):
    model = train_language_model(
        with_conflicting_columns(documents(spark, [])), passes=1
    )
    assert model.score(documents(spark, [])).count() == 0
    docs_df = with_conflicting_columns(
        table(spark, [{"doc_id": None, "text": "a b"}] * 2)
    )
    assert [tuple(row) for row in model.score(docs_df).collect()] == [
        (None, 3, 0, 0, pytest.approx(-3 * math.log10(8192)))
    ] * 2
