"""Test prefix hashes against direct polynomial evaluation, and spans and extensions against character comparison."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from skyledger.llm.fingerprints import (
    POLYNOMIALS,
    PrefixHashes,
    common_extension,
    compare_versions,
    span_hashes,
)
from skyledger.session import create_local_df
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)


def polynomial_hash(span):
    high, low = (
        sum(
            (ord(char) + 1) * pow(base, position, prime)
            for position, char in enumerate(span)
        )
        % prime
        for prime, base in POLYNOMIALS
    )
    return high << 32 | low


def test_moduli_are_prime_and_bases_have_no_short_cycle():
    for prime, base in POLYNOMIALS:
        assert all(prime % divisor for divisor in range(2, 50_000))
        assert all(
            pow(base, (prime - 1) // divisor, prime) != 1
            for divisor in range(3, 50_000)
            if (prime - 1) % divisor == 0
        )


def test_span_hash_matches_polynomial_hash_at_any_offset():
    texts = ["ab😀ab\x00", "", "\U0010ffffé😀ab"]
    spans = [
        (row, start, stop - start)
        for row, text in enumerate(texts)
        for stop in range(len(text) + 1)
        for start in range(stop + 1)
    ]
    actual = PrefixHashes(pa.array(texts)).of_spans(*np.array(spans).T)
    assert actual.tolist() == [
        polynomial_hash(texts[row][start : start + length])
        for row, start, length in spans
    ]


def test_out_of_bounds_spans_hash_to_null(spark):
    rows = [
        {
            "text": "abab",
            "starts": [0, 2, 4, 3, -1, None, 0],
            "lengths": [2, 2, 0, 2, 1, 1],
        },
        {"starts": [0], "lengths": [0]},
        {},
    ]
    input_df = create_local_df(
        spark, rows, "text string, starts array<int>, lengths array<int>"
    )
    hashed_df = input_df.select(span_hashes("text", "starts", "lengths"))
    assert [row[0] for row in hashed_df.collect()] == [
        [polynomial_hash("ab"), polynomial_hash("ab"), 0, None, None, None, None],
        [0],
        [],
    ]


def test_common_extension_finds_first_mismatch(spark):
    rng = random.Random(1)
    long_text = prose(1, 100_000)
    pairs = [
        ["".join(rng.choices("😀😀😀😀a", k=rng.randrange(30))) for _ in range(2)]
        for _ in range(500)
    ]
    rows = [
        {"a": a, "b": b, "i": rng.randrange(12), "j": rng.randrange(12)}
        for a, b in pairs
    ]
    rows.append({"a": f"{long_text}x", "b": f"..{long_text}y", "i": 0, "j": 2})
    expected = [
        len(commonprefix([row["a"][row["i"] :], row["b"][row["j"] :]])) for row in rows
    ]
    rows += [
        {"a": None, "b": "a", "i": 0, "j": 0},
        {"a": "a", "b": "a", "i": None, "j": 0},
        {"a": "aa", "b": "aa", "i": 0, "j": -1},
    ]
    result_df = create_local_df(spark, rows, "a string, b string, i int, j int").select(
        common_extension("a", "b", F.col("i"), F.col("j"))
    )
    assert [row[0] for row in result_df.collect()] == [*expected, 0, 0, 0]


def test_similarity_is_common_prefix_and_suffix_ratio_rounded_down(spark):
    text, other_text = prose(1, 500), prose(2, 500)
    pairs = [(edge_case, edge_case or "") for edge_case in EDGE_CASE_TEXTS] + [
        (text, other_text),
        (text, None),
        ("a", "a\x00"),
        ("aaaa", "aaaaaaaa"),
    ]
    pairs += [
        (text, text[:start] + "§" + text[stop:])
        for start, stop in [(0, 1), (1500, 9999), (0, 1500), (700, 701), (33, 2000)]
    ]
    input_df = with_conflicting_columns(
        create_local_df(
            spark,
            ({"text": a, "new": b} for a, b in pairs * 2),
            "text string, new string",
        )
    )
    actual = compare_versions(
        input_df.withColumn("fingerprint", F.lit(0)), new="new"
    ).collect()
    for row in actual:
        a, b = row.text or "", row.new or ""
        common_length = min(
            len(commonprefix([a, b])) + len(commonprefix([a[::-1], b[::-1]])),
            len(a),
            len(b),
        )
        similarity = 1 if a == b else common_length / max(len(a), len(b))
        assert 0.8 * similarity <= row.near_new <= similarity and (
            row.near_new == 1
        ) == (row.fingerprint == row.new_fingerprint) == (a == b)
    assert len(actual) == 2 * len(pairs) and all(
        actual[0][name] == "theirs" for name in CONFLICTING_COLUMNS
    )
    assert compare_versions(input_df.limit(0), new="new").collect() == []
