"""Quality rules: remove per-host boilerplate lines and reject short, repetitive or mostly boilerplate documents.

Lines are compared by a 64-bit hash of their lowercased words, with every number replaced by 0, so boilerplate that
differs only in dates or numbers counts as one line. Only the hashes are shuffled to compute line frequencies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import ragged
from skyledger.llm.corpus import (
    map_batches,
    read_corpus_table,
    materialize,
    make_text_udf,
    whole_text,
)
from skyledger.llm.words import TokenizedTexts, hash_strings
from skyledger.operators.frames import aggregate, project

# Characters counted by the n_symbols metric.
SYMBOLS = "#*$%&|<>"
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_REPEAT_WIDTH = 3
_LINES_SCHEMA = """host bigint, content bigint, digest string, n_words bigint, n_repeat_words bigint,
    numbers array<int>, hashes array<bigint>, words array<int>"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The base rules reject documents with too few words, or too many words in repeated trigrams.

    A line is removed if it occurs in more than `max_line_documents` distinct documents on a host, and in more than
    `max_line_percent` of them. The host's document count is capped at `host_size_ceiling` so that unrelated documents
    can't dilute a line's frequency: by default the threshold is five documents regardless of host size. A document
    fails the word-loss check if line removal leaves too few words or removes too large a percentage.

    Line removal would otherwise reject every document in a group of near-duplicates. So if the documents that pass
    without a line are a minority of those containing it, and number fewer than `max_line_documents`, the line is
    treated as duplicated content rather than boilerplate and is retained in one document.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_percent: float = 0.5
    max_removed_percent: int = 70
    host_size_ceiling: int = 1000


def _fails_base_rules(rules: QualityRules) -> str:
    return f"(n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words)"


def _loses_too_many_words(
    rules: QualityRules, n_removed_sql: str = "n_removed_words"
) -> str:
    return (
        f"({n_removed_sql} > 0 AND (n_words - {n_removed_sql} < {rules.min_words}"
        f" OR 100 * {n_removed_sql} > {rules.max_removed_percent} * n_words))"
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that belong to an n-gram repeated within that text."""
    n_windows = np.maximum(words.counts - _REPEAT_WIDTH + 1, 0)
    starts = ragged.expand_spans(words.offsets[:-1], n_windows)
    # Salt each hash with the text index so identical n-grams in different texts don't match.
    keys = words.window_hashes(_REPEAT_WIDTH)[starts] + np.repeat(
        np.arange(len(n_windows), dtype=np.uint64), n_windows
    )
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(_REPEAT_WIDTH)] = True
    return ragged.row_totals(is_repeated, words.offsets)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )[codes]
    keys = np.sort(
        (ragged.offsets_to_row_indices(lines.offsets.to_numpy()) << 32 | codes)[
            has_word
        ]
    )
    return np.bincount(keys[1:][np.diff(keys) == 0] >> 32, minlength=len(texts))


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    vocab_bytes, vocab_offsets = ragged.unpack(words.spellings)
    symbol_counts = ragged.row_totals(
        np.isin(vocab_bytes, list(SYMBOLS.encode())), vocab_offsets
    )
    char_counts = pc.utf8_length(words.spellings).to_numpy()
    sums = (
        ragged.row_totals(per_word[words.codes], words.offsets)
        for per_word in (char_counts, symbol_counts)
    )
    return pa.StructArray.from_arrays(
        [
            words.counts,
            *sums,
            _count_duplicate_lines(texts),
            _count_repeated_words(words),
        ],
        QUALITY_METRICS,
    )


def _hash_lines(portion: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return the 0-based line numbers, hashes and word counts of each text's non-blank lines.

    Also includes the two metrics used by the base rules, n_words and n_repeat_words.
    """
    lines = pc.split_pattern(portion["text"], "\n")
    line_offsets = lines.offsets.to_numpy()
    words = TokenizedTexts.of(lines.flatten())
    normalised_vocab = pc.replace_substring_regex(
        pc.utf8_lower(words.spellings), "[0-9]+", "0"
    )
    normalised_lines = pc.binary_join(
        pa.ListArray.from_arrays(words.offsets, normalised_vocab.take(words.codes)),
        pa.scalar(" ", normalised_vocab.type),
    )
    has_word = words.counts > 0
    offsets = ragged.lengths_to_offsets(has_word)[line_offsets]
    fields = {
        "numbers": ragged.expand_spans(0, np.diff(line_offsets)),
        "hashes": hash_strings(normalised_lines).view(np.int64),
        "words": words.counts,
    }
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values[has_word])
        for name, values in fields.items()
    }
    doc_words = TokenizedTexts(
        words.spellings, words.codes, words.offsets[line_offsets]
    )
    keys = {name: portion[name] for name in ("host", "content", "digest")}
    return {
        **keys,
        "n_words": doc_words.counts,
        "n_repeat_words": _count_repeated_words(doc_words),
        **list_columns,
    }


def _find_frequent_lines(keyed: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the `lines` above the frequency thresholds and their word count, `n_removed_words`, per (host, content)."""
    hashed = map_batches(
        project(keyed, "host", "content", "text", digest="md5(text)"),
        _hash_lines,
        _LINES_SCHEMA,
    )
    unique_docs = materialize(hashed.distinct(), "line-hashes")
    host_sizes = aggregate(
        unique_docs,
        "host",
        host_documents=f"least(count(1), {rules.host_size_ceiling})",
    )
    occurrences = project(unique_docs, "host", hash="explode(array_distinct(hashes))")
    frequencies = aggregate(occurrences, "host", "hash", documents="count(1)")
    repeated = frequencies.filter(f"documents > {rules.max_line_documents}").join(
        host_sizes, "host"
    )
    frequent = repeated.filter(
        f"100 * documents > {rules.max_line_percent} * host_documents"
    )
    doc_cols = "host", "content", "digest", "n_words", "n_repeat_words"
    lines = project(
        unique_docs,
        *doc_cols,
        "inline(arrays_zip(numbers, hashes, words)) AS (number, hash, words)",
    )
    matched = lines.join(
        materialize(frequent.select("host", "hash"), "frequent-lines"),
        ["host", "hash"],
        "left_semi",
    )
    lines_by_doc = aggregate(
        matched,
        *doc_cols,
        lines="sort_array(collect_list(struct(number, hash, words)))",
        n_removed_words="sum(words)",
    )
    return materialize(lines_by_doc, "shared-lines")


def _find_lines_to_keep(frequent: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the duplicated lines to retain per (host, content): `spared_lines` (line numbers) and `n_spared_words`.

    Candidates are documents that fail the word-loss check but would pass with their duplicated lines. Each line is
    retained in the candidate with the most duplicated words, with ties broken by highest MD5. The ranking is the same
    for every line, so the most complete document in a near-duplicate group keeps its content intact.
    """
    fails_base = _fails_base_rules(rules)
    fails_word_loss = _loses_too_many_words(rules)
    occurrences = project(
        frequent,
        "host",
        hash="explode(array_distinct(lines.hash))",
        passes=f"NOT ({fails_base} OR {fails_word_loss})",
    )
    counts = aggregate(
        occurrences, "host", "hash", documents="count(1)", passing="count_if(passes)"
    )
    duplicated = counts.filter(
        f"passing < {rules.max_line_documents} AND 2 * passing < documents"
    ).select("host", "hash")
    doc_cols = "host", "content", "digest", "n_words", "n_removed_words"
    failing_doc_lines = project(
        frequent.filter(f"{fails_word_loss} AND NOT {fails_base}"),
        *doc_cols,
        "inline(lines)",
    )
    candidate_docs = aggregate(
        failing_doc_lines.join(
            materialize(duplicated, "copied-lines"), ["host", "hash"], "left_semi"
        ),
        *doc_cols,
        lines="collect_list(struct(number, hash, words))",
        n_copied_words="sum(words)",
    ).filter(
        f"NOT {_loses_too_many_words(rules, '(n_removed_words - n_copied_words)')}"
    )
    candidate_lines = aggregate(
        project(candidate_docs, *doc_cols, "n_copied_words", "inline(lines)"),
        *doc_cols,
        "n_copied_words",
        "hash",
        claim="struct(n_copied_words, digest, content, collect_list(number) AS numbers, sum(words) AS words)",
    )
    retained_lines = aggregate(
        candidate_lines, "host", "hash", claim="max(claim)"
    ).select("host", "claim.*")
    return aggregate(
        retained_lines,
        "host",
        "content",
        spared_lines="flatten(collect_list(numbers))",
        n_spared_words="sum(words)",
    )


def _find_lines_to_remove(keyed: DataFrame, rules: QualityRules) -> DataFrame:
    """Return `removed_lines` (line numbers) and `n_removed_words` for each (host, content) with frequent lines."""
    frequent = _find_frequent_lines(keyed, rules)
    removals = project(
        frequent.join(
            _find_lines_to_keep(frequent, rules).hint("merge"),
            ["host", "content"],
            "left",
        ),
        "host",
        "content",
        removed_lines="array_except(lines.number, coalesce(spared_lines, array()))",
        n_removed_words="n_removed_words - coalesce(n_spared_words, 0)",
    )
    return materialize(removals, "removed-lines")


def _apply_rules(
    documents: DataFrame, passthrough_cols: str, host_col: str, rules: QualityRules
) -> DataFrame:
    """Return each row's quality metrics and rule results, with `passthrough_cols` nested in a `document` struct."""
    text = whole_text()
    keyed = documents.select(
        F.struct(passthrough_cols).alias("document"),
        F.xxhash64(host_col).alias("host"),
        F.xxhash64(text).alias("content"),
        text.alias("text"),
    )
    metrics_udf = make_text_udf(
        _compute_metrics,
        ", ".join(f"{name} bigint" for name in QUALITY_METRICS),
        once=True,
    )
    metrics = keyed.withColumn("measures", metrics_udf("text")).select(
        "document", "host", "content", "measures.*"
    )
    # Removals have one row per document and grow with the corpus, so use a sort-merge join rather than a broadcast.
    evaluated = project(
        metrics.join(
            _find_lines_to_remove(keyed, rules).hint("merge"),
            ["host", "content"],
            "left",
        ),
        "document",
        *QUALITY_METRICS,
        base_failed=_fails_base_rules(rules),
        removed_lines="coalesce(removed_lines, array())",
        n_removed_words="coalesce(n_removed_words, 0)",
    )
    return project(
        evaluated, "*", kept=f"NOT base_failed AND NOT {_loses_too_many_words(rules)}"
    )


def evaluate_documents(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's doc_id, full-text `QUALITY_METRICS`, base_failed, kept, n_removed_words and removed_lines.

    Identical texts and duplicate rows count as one document, so they don't inflate line frequencies, and all get the
    same result. Rows with a null host are grouped as one host. Null or empty text has no words and fails. Blank lines
    are never removed. Null doc_ids pass through, extra columns are ignored, and empty input yields empty output.
    """
    evaluated = _apply_rules(documents, "doc_id", host_col, rules)
    return evaluated.select(
        "document.doc_id",
        *QUALITY_METRICS,
        "base_failed",
        "kept",
        "n_removed_words",
        "removed_lines",
    )


def clean_documents(
    documents: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, with all input columns and with boilerplate lines removed.

    The `n_chars` column is recomputed if present.
    """
    cleaned_text_sql = """
        transform(array(split(document.text, '\\n')), lines ->
            array_join(transform(array_except(sequence(0, size(lines) - 1), removed_lines), at -> lines[at]), '\\n'))[0]
    """
    text = F.expr(f"IF(size(removed_lines) = 0, document.text, {cleaned_text_sql})")
    passing_docs = _apply_rules(documents, "*", host_col, rules).filter("kept")
    cleaned = passing_docs.select(
        F.col("document").withField("text", text).alias("document")
    ).select("document.*")
    if "n_chars" in documents.columns:
        return cleaned.withColumn(
            "n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)
        )
    return cleaned


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes the rules after per-source boilerplate removal."""
    return evaluate_documents(read_corpus_table(spark, data_dir))
