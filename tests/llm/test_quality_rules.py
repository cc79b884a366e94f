"""Test the quality rules against reference SQL and hand-computed cases."""

from skyledger.llm.check_sql import QUALITY_VERDICTS_SQL
from skyledger.llm.quality_rules import (
    QUALITY_METRICS,
    QualityRules,
    clean_documents,
    evaluate_documents,
    quality_verdicts,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    query_duckdb,
    index_by_id,
    document_rows,
    documents,
    prose,
    table,
    with_conflicting_columns,
    write_corpus,
)

TERMS = prose("terms", 70)


def make_site_rows():
    """Build six pages with shared boilerplate (the last has little else), then cases where no lines may be removed."""
    texts = [
        f"Posted  on {day} MAY\n{prose(day, 10 if day == 12 else 60)}\n\n{TERMS}"
        for day in range(7, 13)
    ]
    rows = document_rows(
        [
            *texts,
            *[prose("copied", 80, line_words=20)] * 20,
            texts[0],
            texts[1],
            *EDGE_CASE_TEXTS,
        ]
    )
    rows[26]["source"], rows[27]["source"] = "elsewhere", None
    return rows


def near_copies(seed, count):
    """Return a ten-line text followed by near-duplicates, each with a unique word appended to one line."""
    lines = prose(seed, 120, line_words=12).split("\n")
    variants = (
        [
            f"{line} {'z' * copy_id}" if index == copy_id % 10 else line
            for index, line in enumerate(lines)
        ]
        for copy_id in range(1, count)
    )
    return ["\n".join(doc_lines) for doc_lines in (lines, *variants)]


def test_metrics_match_hand_computed_values(spark):
    actual = index_by_id(
        evaluate_documents(
            documents(
                spark,
                [
                    "é# b c\n \né# b c\n \n<d>\né# b c ",
                    "a a a a",
                    "a b c",
                    "a b c",
                    None,
                ],
            )
        )
    )
    assert [
        [actual[doc_id][name] for name in QUALITY_METRICS] for doc_id in range(5)
    ] == [
        [10, 15, 5, 1, 9],
        [4, 4, 0, 0, 4],
        [3, 3, 0, 0, 0],
        [3, 3, 0, 0, 0],
        [0, 0, 0, 0, 0],
    ]


def test_removes_host_boilerplate_and_drops_only_documents_with_too_little_content(
    spark,
):
    rows = make_site_rows()
    cleaned = index_by_id(clean_documents(with_conflicting_columns(table(spark, rows))))
    assert sorted(cleaned) == [*range(5), *range(6, 28)]
    assert [cleaned[doc_id]["text"] for doc_id in range(5)] == [
        f"{prose(day, 60)}\n" for day in range(7, 12)
    ]
    assert all(
        cleaned[doc_id]["text"] == rows[doc_id]["text"] for doc_id in range(6, 28)
    )
    assert all(
        row["n_chars"] == len(row["text"])
        and {row[name] for name in CONFLICTING_COLUMNS} == {"theirs"}
        for row in cleaned.values()
    )


def test_line_is_removed_only_above_both_thresholds(spark):
    for rules in (
        QualityRules(max_line_documents=6),
        QualityRules(max_line_percent=30),
    ):
        assert (
            evaluate_documents(table(spark, make_site_rows()), rules=rules)
            .filter("n_removed_words > 0")
            .count()
            == 0
        )


def test_verdicts_are_stable_when_unrelated_documents_are_added_to_host(spark):
    wrapped = [
        f"{prose(f'own {page}', 60 if page else 10)}\n{prose('wrapped', 72, line_words=4)}"
        for page in range(6)
    ]
    base_rows = make_site_rows() + [
        row | {"doc_id": 100 + row["doc_id"]} for row in document_rows(wrapped)
    ]
    unrelated = document_rows([prose(f"other {seed}", 60) for seed in range(5000)])
    extra_rows = [row | {"doc_id": 1000 + row["doc_id"]} for row in unrelated]
    before, after = (
        index_by_id(evaluate_documents(table(spark, rows)))
        for rows in (base_rows, base_rows + extra_rows)
    )
    assert {doc_id: after[doc_id] for doc_id in before} == before
    assert [
        (after[doc_id]["kept"], after[doc_id]["n_removed_words"])
        for doc_id in (4, 5, 100, 101)
    ] == [
        (True, 74),
        (False, 74),
        (False, 72),
        (True, 72),
    ]
    assert all(after[row["doc_id"]]["kept"] for row in extra_rows)


def test_keeps_one_full_text_without_boilerplate_per_near_duplicate_group(
    spark, tmp_path
):
    groups = [near_copies(f"group {count}", count) for count in (8, 40, 300)]
    # Synthetic low-quality case: the copy with the most duplicated words is too repetitive to represent its group.
    doubled = f"{groups[1][0]}\n{groups[1][0]}"
    for n_unrelated in (5, 3000):
        unrelated = [prose(f"other {seed}", 60) for seed in range(n_unrelated)]
        texts = [*groups[0], *groups[1], *groups[2], doubled, *unrelated]
        rows = document_rows([f"{text}\n{TERMS}" for text in texts])
        cleaned = [row.text for row in clean_documents(table(spark, rows)).collect()]
        assert sorted(cleaned) == sorted([*(group[0] for group in groups), *unrelated])
    data_dir = write_corpus(tmp_path, documents=rows[1:])
    assert index_by_id(quality_verdicts(spark, data_dir)) == query_duckdb(
        data_dir, QUALITY_VERDICTS_SQL
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [row | {"doc_id": None, "source": None} for row in make_site_rows()[:6]] * 2
    actual = sorted(
        (row.kept, row.n_removed_words, row.removed_lines)
        for row in evaluate_documents(table(spark, rows)).collect()
    )
    assert actual == [(False, 74, [0, 3])] * 2 + [(True, 74, [0, 3])] * 10
    assert clean_documents(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    boundary_texts = [
        prose(1, 49),
        prose(2, 50),
        f"{'x ' * 30}{prose(3, 30)}",
        f"{'x ' * 31}{prose(3, 30)}",
        prose(4, 40_000, 900),
    ]
    boundary_rows = [
        row | {"doc_id": 100 + row["doc_id"]} for row in document_rows(boundary_texts)
    ]
    for data_dir in (
        sample_dir,
        write_corpus(tmp_path, documents=make_site_rows() + boundary_rows),
    ):
        assert index_by_id(quality_verdicts(spark, data_dir)) == query_duckdb(
            data_dir, QUALITY_VERDICTS_SQL
        )
