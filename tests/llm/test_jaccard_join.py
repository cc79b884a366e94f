"""Test the Jaccard join, its count tree and connected components against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from skyledger.llm import ragged
from skyledger.llm.check_sql import NEAR_DUPLICATE_GROUPS_SQL
from skyledger.llm.components import connected_components
from skyledger.llm.corpus import DocumentBlocks
from skyledger.llm.count_tree import TokenSets
from skyledger.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    near_duplicate_groups,
)
from skyledger.llm.shingles import ShingleSets, find_shared_shingles
from skyledger.session import create_local_df
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    query_duckdb,
    index_by_id,
    documents,
    split_lowercase_words,
    prose,
    table,
    with_conflicting_columns,
)


def shingles_of(text, width=5):
    words = split_lowercase_words(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, threshold=Fraction(4, 5)):
    pairs = combinations(enumerate(sets), 2)
    return {
        (a, b): len(set_a & set_b)
        for (a, set_a), (b, set_b) in pairs
        if set_a and len(set_a & set_b) >= threshold * len(set_a | set_b)
    }


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(3)] = [
            f"w{rng.randrange(3)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_near_duplicate_texts(seed):
    """Generate near-duplicates around the threshold, a chain, a large cluster and unrelated texts sharing a passage."""
    rng = random.Random(seed)
    chain_words = prose("chain", 200).split()
    passage = prose("passage", 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b C",
        "a  B\nc",
        "a b c d",
        "é b c",
        "É b c",
    ]
    texts += [
        apply_random_edits(rng, prose(base, 30 + 9 * base), rng.randrange(4))
        for base in range(12)
        for _ in range(5)
    ]
    texts += [" ".join(chain_words[start : start + 58]) for start in range(0, 120, 6)]
    texts += [
        apply_random_edits(rng, prose("crowd", 90), rng.randrange(3))
        for _ in range(110)
    ]
    texts += [f"{passage} {prose(n_words, n_words)}" for n_words in range(1, 25)]
    return rng.sample(texts, len(texts))


def make_token_sets(sets):
    hashes = np.array(
        [
            xxh3_64_intdigest(" ".join(shingle)) >> 1
            for shingles in sets
            for shingle in shingles
        ]
    )
    sizes = np.array(list(map(len, sets)))
    return TokenSets.of(hashes, ragged.lengths_to_offsets(sizes), sizes)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_count_tree_finds_all_similar_pairs(threshold):
    sets = list(filter(None, map(shingles_of, make_near_duplicate_texts(1))))
    all_ids = np.arange(len(sets))
    expected = brute_force_similar_pairs(sets, threshold)
    actual = make_token_sets(sets).links(len(sets), all_ids, threshold, spanning=False)
    assert {
        (neighbor, query): overlap for query, neighbor, overlap in actual
    } == expected
    spanning_edges = [
        (neighbor, query)
        for query, neighbor, _ in make_token_sets(sets).links(
            len(sets), all_ids, threshold, spanning=True
        )
    ]
    labels = reference_connected_components(all_ids, expected)
    assert reference_connected_components(all_ids, spanning_edges) == labels and len(
        spanning_edges
    ) == len(sets) - len(set(labels.values()))


def test_bound_prunes_unrelated_sets_of_equal_size():
    all_ids = np.arange(200)
    sets = make_token_sets([shingles_of(prose(seed, 300)) for seed in range(200)])
    assert all(
        candidates.tolist() == [query]
        for query, candidates in sets.candidates(all_ids, all_ids, Fraction(4, 5))
    )


@pytest.mark.parametrize("fan_in", [3, 5, 1000])
def test_shingle_counts_are_independent_of_fan_in(spark, fan_in):
    texts = make_near_duplicate_texts(3)
    hashed = ShingleSets.of(pa.array([text or "" for text in texts]), 5)
    sets = [
        shingles.tolist()
        for shingles in np.split(hashed.hashes.view(np.int64), hashed.offsets[1:-1])
    ]
    counts = Counter(shingle for shingles in sets for shingle in shingles)
    blocks = DocumentBlocks.of(documents(spark, texts), block_bytes=10_000)
    assert blocks.count > 9
    actual = index_by_id(find_shared_shingles(blocks, 5, Fraction(1, 2), fan_in))
    for doc_id, shingles in enumerate(sets):
        shared = sorted(
            (shingle for shingle in shingles if counts[shingle] > 1), key=counts.get
        )
        assert actual[doc_id]["shared"] == (
            shared if shingles and 2 * len(shared) >= len(shingles) else None
        )


def test_connected_components_of_long_paths_and_large_stars(spark):
    rng = random.Random(2)
    path = rng.sample(range(-40, 40), 80)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_df(
            spark, ({"x": a, "y": b} for a, b in edges), "x bigint, y bigint"
        )
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


@pytest.mark.parametrize(
    ("threshold", "width", "cell_shingles"), [(0.8, 5, 700), (0.55, 2, 3000)]
)
def test_groups_and_pairs_are_exact_across_many_cells_and_blocks(
    spark, threshold, width, cell_shingles
):
    texts = make_near_duplicate_texts(width)
    sets = [shingles_of(text, width) for text in texts]
    edges = brute_force_similar_pairs(sets, Fraction(str(threshold)))
    labels = reference_connected_components(range(len(texts)), edges)
    sizes = Counter(labels.values())
    join = JaccardJoin(
        with_conflicting_columns(documents(spark, texts)),
        threshold,
        width,
        cell_shingles,
        block_bytes=15_000,
    )
    expected = [
        (doc_id, len(sets[doc_id]), label, sizes[label])
        for doc_id, label in labels.items()
    ]
    assert sorted(map(tuple, join.components().collect())) == expected

    representatives = {
        doc_id: sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    }
    assert {
        row.doc_id: row.representative_id for row in join.membership().collect()
    } == representatives
    expected_pairs = [
        (a, b, overlap, len(sets[a] | sets[b]))
        for (a, b), overlap in edges.items()
        if (representatives[a], representatives[b]) == (a, b)
    ]
    assert sorted(tuple(row)[:4] for row in join.pairs().collect()) == sorted(
        expected_pairs
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = prose(1, 60_000)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (3, f"{long_text} more"),
        (9, "a b c d e f g h"),
        (8, "a b c d e f g h i"),
        (10, "k l m n o p q"),
        (11, "k l m n o p q r"),
        (20, None),
        (21, ""),
        (None, "x"),
        (None, "x"),
        (None, "y"),
    ]
    input_df = with_conflicting_columns(
        table(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    actual = deduplicated_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        [3, 8, 10, 11, 20, 21, None, None]
    )
    assert all(actual[0][name] == "theirs" for name in CONFLICTING_COLUMNS)


def test_texts_with_duplicate_or_null_ids_are_deduplicated_independently(spark):
    text_a, text_b, text_c, text_d = (prose(seed, 60) for seed in range(4))
    rows = [
        (2, f"a {text_a}"),
        (4, f"a {text_a} more"),
        (4, f"b {text_b}"),
        (4, f"c {text_c}"),
        (6, text_b),
        (None, text_c),
        (None, text_d),
        *[(None, f"{text_d} more")] * 300,
    ]
    deduplicated = drop_near_duplicates(
        table(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    ).collect()
    actual = Counter(
        (row.doc_id, row.text.removesuffix(" more")) for row in deduplicated
    )
    assert actual == Counter([rows[0], rows[2], rows[3], (None, text_d)])


def test_duplicate_rows_across_many_blocks_form_one_group(spark):
    hot_text = prose("hot", 60)
    rows = [{"doc_id": 9, "text": hot_text}] * 200 + [
        {"doc_id": 3, "text": f"{hot_text} more"},
        {"doc_id": 1, "text": "alone"},
    ]
    actual = Counter(
        map(
            tuple,
            JaccardJoin(table(spark, rows), block_bytes=8000).components().collect(),
        )
    )
    assert actual == {(9, 56, 3, 201): 200, (3, 57, 3, 201): 1, (1, 1, 1, 1): 1}


def test_components_include_rows_with_duplicate_and_null_ids(spark):
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [
            (4, "a"),
            (4, "a"),
            (None, "a"),
            (4, "b"),
            (2, "b"),
            (None, "c"),
        ]
    ]
    actual = Counter(map(tuple, JaccardJoin(table(spark, rows)).components().collect()))
    assert actual == Counter(
        [
            (4, 1, 4, 3),
            (4, 1, 4, 3),
            (None, 1, 4, 3),
            (4, 1, 2, 2),
            (2, 1, 2, 2),
            (None, 1, None, 1),
        ]
    )


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin(documents(spark, [])).components().count() == 0


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir):
    assert index_by_id(near_duplicate_groups(spark, sample_dir)) == query_duckdb(
        sample_dir, NEAR_DUPLICATE_GROUPS_SQL
    )
