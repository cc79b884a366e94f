"""Extract the main text of web pages by removing lines shared with their nearest neighbours by URL.

Pages with similar paths on the same host tend to share a template. Each page is aligned with its neighbours by longest
common subsequence (LCS), and matching lines are treated as template. Ads and menus that vary between pages never
match, so lines that the markup identifies as boilerplate are removed afterwards.

Only URLs and line hashes are sorted and paired, in fixed-size blocks, so the cost per page does not grow with the size
of the host.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from skyledger.llm.corpus import read_corpus_table, materialize, make_text_udf
from skyledger.llm.html_lines import (
    Line,
    select_lines_around_headline,
    extract_page_lines,
)
from skyledger.operators.frames import project
from skyledger.operators.ranking import add_global_row_number

# Number of neighbours each page is compared with.
NEIGHBOURS = 4

_RUN_PAGES = 256
# Alignments whose DP table exceeds this many cells are split in half first to keep memory usage linear.
_ALIGNMENT_CELLS = 1 << 26
_URL = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_OUTLINE = "hashes array<bigint>, lengths array<int>, declared boolean"


def _iter_lcs_bit_rows(left: Sequence[int], right: Sequence[int]) -> Iterator[int]:
    """Yield a bit vector over `right` for each item of `left`, with 0 where the LCS length increases (Hyyrö, 2004)."""
    positions = defaultdict(list)
    for idx, item in enumerate(right):
        positions[item].append(idx)
    masks = {
        item: sum(1 << idx for idx in indices)
        for item, indices in positions.items()
        if len(indices) > 8
    }
    row = full_mask = (1 << len(right)) - 1
    for item in left:
        matches = row & (
            masks.get(item) or sum(1 << idx for idx in positions.get(item, ()))
        )
        yield (row := ((row + matches) | (row - matches)) & full_mask)


def _lcs_lengths_by_prefix(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the LCS length between `left` and each prefix of `right`."""
    [last_row] = deque(_iter_lcs_bit_rows(left, right), maxlen=1)
    return list(
        accumulate(
            (bit == "0" for bit in reversed(f"{last_row:0{len(right)}b}")), initial=0
        )
    )


def _align(left: Sequence[int], right: Sequence[int], max_cells: int) -> list[int]:
    if len(left) > 1 and len(left) * len(right) > max_cells:
        mid = len(left) // 2
        forward = _lcs_lengths_by_prefix(left[:mid], right)
        backward = _lcs_lengths_by_prefix(left[mid:][::-1], right[::-1])
        split_idx = max(
            range(len(right) + 1),
            key=lambda idx: forward[idx] + backward[len(right) - idx],
        )
        suffix_matches = _align(left[mid:], right[split_idx:], max_cells)
        return _align(left[:mid], right[:split_idx], max_cells) + [
            mid + idx for idx in suffix_matches
        ]
    rows = list(_iter_lcs_bit_rows(left, right))
    matches = []
    left_idx = len(left) - 1
    right_idx = len(right) - 1
    while left_idx >= 0 and right_idx >= 0:
        if left[left_idx] == right[right_idx]:
            matches.append(left_idx)
            left_idx, right_idx = left_idx - 1, right_idx - 1
        elif rows[left_idx] >> right_idx & 1:
            right_idx -= 1
        else:
            left_idx -= 1
    return matches[::-1]


def longest_common_subsequence(
    left: Sequence[int], right: Sequence[int], max_cells: int = _ALIGNMENT_CELLS
) -> list[int]:
    """Return the indices in `left` of a longest common subsequence with `right`."""
    common_items = {*left} & {*right}
    if not common_items:
        return []
    indices = [idx for idx, item in enumerate(left) if item in common_items]
    matches = _align(
        [left[idx] for idx in indices],
        [item for item in right if item in common_items],
        max_cells,
    )
    return [indices[idx] for idx in matches]


def find_template_lines(
    hashes: list[int], lengths: list[int], declared: bool, neighbours: list[list[int]]
) -> list[int]:
    """Return the indices of a page's template lines, detected by aligning it with its neighbours.

    Markup boilerplate (passed with length 0) is aligned but not returned, since it is removed anyway. A neighbour that
    shares over 95% of the remaining text, or over half if the markup has a `declared` article, is ignored as a
    near-duplicate. A template line must match in at least half of the other neighbours. Because articles can quote
    each other, a line of a declared article must match in a full set of `NEIGHBOURS` pages.
    """
    max_shared_chars = sum(lengths) * (0.5 if declared else 0.95)
    alignments = [
        longest_common_subsequence(hashes, neighbour) for neighbour in neighbours
    ]
    valid_alignments = [
        indices
        for indices in alignments
        if sum(lengths[idx] for idx in indices) <= max_shared_chars
    ]
    min_votes = NEIGHBOURS if declared else len(valid_alignments) / 2
    votes = Counter(idx for indices in valid_alignments for idx in indices)
    return sorted(
        idx for idx, count in votes.items() if count >= min_votes and lengths[idx]
    )


def _extract_lines(html: str, trust_markup: bool) -> list[Line]:
    lines = extract_page_lines(html)
    return lines if trust_markup else [Line(line.text, line.element) for line in lines]


def _build_outlines(pages: pa.Array, trust_markup: bool) -> pa.Array:
    hashes, lengths, has_article = [], [], []
    for html in pages.to_pylist():
        lines = _extract_lines(html, trust_markup)
        hashes.append([xxh3_64_intdigest(line.text) >> 1 for line in lines])
        lengths.append([0 if line.is_furniture else len(line.text) for line in lines])
        has_article.append(any(line.in_article for line in lines))
    fields = (
        pa.array(hashes, pa.list_(pa.int64())),
        pa.array(lengths, pa.list_(pa.int32())),
        pa.array(has_article),
    )
    return pa.StructArray.from_arrays(fields, ["hashes", "lengths", "declared"])


def _find_template(outlines: pa.Array, neighbours: pa.Array) -> pa.Array:
    template_indices = (
        find_template_lines(**outline, neighbours=hashes)
        for outline, hashes in zip(outlines.to_pylist(), neighbours.to_pylist())
    )
    return pa.array(template_indices, pa.list_(pa.int32()))


def _strip_template(
    pages: pa.Array, templates: pa.Array, trust_markup: bool
) -> pa.Array:
    texts = []
    for html, template in zip(pages.to_pylist(), templates.to_pylist()):
        template_indices = set(template or ())
        lines = [
            line
            for idx, line in enumerate(_extract_lines(html, trust_markup))
            if idx not in template_indices
        ]
        if trust_markup:
            lines = select_lines_around_headline(
                [line for line in lines if not line.is_furniture]
            )
        texts.append(" ".join(line.text for line in lines))
    return pa.array(texts, pa.string())


def _with_neighbours(outlines: DataFrame) -> DataFrame:
    """Add the line hashes of the nearest pages on the same host, ranked by common path prefix, then sort distance.

    Pages are numbered in URL order and partitioned into blocks (`run`). Pages near a block boundary are replicated to
    the adjacent block.
    """
    ranked = add_global_row_number(outlines, "rank", "host", "path", "page")
    block_ids_sql = f"array_distinct(array((rank - {NEIGHBOURS}) DIV {_RUN_PAGES}, (rank + {NEIGHBOURS}) DIV {_RUN_PAGES}))"
    window_sql = f"PARTITION BY run, host ORDER BY rank ROWS BETWEEN {NEIGHBOURS} PRECEDING AND {NEIGHBOURS} FOLLOWING"
    exploded = project(
        ranked, "*", run=f"explode({block_ids_sql})", steps="split(path, '/')"
    )
    with_candidates = project(
        exploded,
        "*",
        near=f"collect_list(struct(rank, steps, outline.hashes)) OVER ({window_sql})",
    )
    nearest_sql = """sort_array(transform(filter(near, other -> other.rank <> rank), other -> struct(
        -array_position(array_append(zip_with(steps, other.steps, (a, b) -> a <=> b), false), false) AS remoteness,
        abs(other.rank - rank) AS distance,
        other.hashes AS hashes
    )))"""
    deduplicated = with_candidates.filter(f"run = rank DIV {_RUN_PAGES}")
    return project(
        deduplicated,
        "page",
        "outline",
        neighbours=f"slice({nearest_sql}.hashes, 1, {NEIGHBOURS})",
    )


def extract_main_text(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """Add a `text` column with each page's main content lines joined by spaces. Requires `url` and `html` columns.

    Null or empty html yields an empty string. Pages with no host, or no other page on their host, rely on markup
    alone. Rows with the same URL and html count as one page and get the same text, and path ties are broken by page
    hash. An existing `text` column is overwritten. If `trust_markup` is false, only shared lines are removed.
    """
    keyed = pages.select(
        F.struct("*").alias("row"),
        F.array(F.xxhash64("url"), F.xxhash64("html")).alias("page"),
    )
    outlines = keyed.select(
        "page",
        F.lower(F.regexp_extract("row.url", _URL, 1)).alias("host"),
        F.regexp_extract("row.url", _URL, 2).alias("path"),
        make_text_udf(partial(_build_outlines, trust_markup=trust_markup), _OUTLINE)(
            "row.html"
        ).alias("outline"),
    )
    paired = _with_neighbours(
        materialize(outlines.filter("host <> ''").distinct(), "page-outlines")
    )
    # Mark the UDF nondeterministic so Spark doesn't recompute the alignment for the filter.
    template = F.arrow_udf(_find_template, "array<int>").asNondeterministic()(
        "outline", "neighbours"
    )
    templates = materialize(
        paired.select("page", template.alias("template")).filter("size(template) > 0"),
        "page-templates",
    )
    text = make_text_udf(partial(_strip_template, trust_markup=trust_markup), "string")(
        "row.html", "template"
    )
    extracted = keyed.join(templates, "page", "left").withColumn("text", text)
    return extracted.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every web page, excluding menus, ads, footers and other boilerplate."""
    extracted = extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
