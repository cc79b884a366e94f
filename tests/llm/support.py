"""Helpers for building small test corpora. All text is synthetic, and unusual or malformed text is intentional."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.llm.corpus import arrow_schema
from skyledger.session import create_local_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "One  TWO\tthree\n",
    "Élan ÉLAN İstanbul ΟΔΟΣ ß",
    "e\u0301 \u0301x",
    "no\u00a0break \u2003 wide\u0085next \x1c",
    "😀 👩\u200d👩\u200d👧 漢字かな \ufeff\ufffd",
    "nul\x00byte",
    "it's we'll 'S ''d 12345 3.14",
    "a <|endoftext|> b<|startoftext|><|endoftext|>  <|ENDOFTEXT|>",
    "#*$%&|<> a\na\n a\na\r\n",
    "x" * 3000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block",
    "key",
    "count",
    "node",
    "cell",
    "row",
    "rank",
    "host",
    "content",
    "document",
    "page",
    "template",
    "score",
    "length",
    "ids",
    "group",
    "slot",
    "address",
    "n_bytes",
    "shard",
    "kept",
    "measures",
    "component_id",
    "label",
    "a.b c",
)

_SYLLABLES = [
    "ta",
    "re",
    "mo",
    "sil",
    "un",
    "ke",
    "dor",
    "ia",
    "pel",
    "vos",
    "an",
    "thi",
    "gu",
    "lem",
    "ö",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words(
        re.sub("[A-Z]+", lambda match: match.group().lower(), text or "")
    )


def prose(seed, n_words, line_words=0):
    """Generate `n_words` random pseudo-words, with a line break after every `line_words` words if nonzero."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    separators = (
        "\n" if line_words and position % line_words == 0 else " "
        for position in range(1, n_words + 1)
    )
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).rstrip()


def document_rows(texts, source="site"):
    """Build one document row per text, with sequential ids starting at 0."""
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "xx",
            "source": source,
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text in enumerate(texts)
    ]


def table(spark, rows, name="documents"):
    return create_local_df(spark, rows, SCHEMAS[name])


def documents(spark, texts):
    return table(spark, document_rows(texts))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def write_corpus(output_dir, **tables):
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), arrow_schema(ddl)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def index_by_id(df, key="doc_id"):
    """Collect the rows as dictionaries indexed by `key`, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def query_duckdb(data_dir, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return {
            row["doc_id"]: row
            for row in connection.sql(query).to_arrow_table().to_pylist()
        }
