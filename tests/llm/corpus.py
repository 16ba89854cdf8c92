"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from landfall.operators.bags import create_literal_df
from tests.support import row_multiset, fixture_data_dir

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "benchmark": {"item_id": "int64", "text": "string"},
}
# Names of the operators' internal columns, plus one name that requires escaping.
COLLIDING_COLUMNS = (
    "block",
    "row",
    "key",
    "identity",
    "hits",
    "scan",
    "digest",
    "_carried_0",
    "a.`b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int,
    num_words: int,
    alphabet: str = string.ascii_lowercase,
    max_word_length: int = 8,
) -> str:
    rng = random.Random(seed)
    words = (
        rng.choices(alphabet, k=rng.randint(2, max_word_length))
        for _ in range(num_words)
    )
    return " ".join(map("".join, words))


def replace_words(text: str, positions: Iterable[int], tag: object) -> str:
    """Replace the words at the given positions with tokens unique to `tag`."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{tag}x{position}"
    return " ".join(words)


def odd_rows() -> list[tuple]:
    """Return edge cases: nulls, empty and long texts, unusual characters, ties and duplicates."""
    long_text = generate_text(1, 40_000)
    typical_text = generate_text(2, 80)
    return [
        (1, None, "en", "a"),
        (2, "", "en", "a"),
        (3, " \t\n\x0b\x0c\r ", None, None),
        (4, "One", "en", None),
        (5, "oNE", None, "b"),
        (6, typical_text, "en", "a"),
        (6, typical_text, "en", "a"),
        (6, generate_text(3, 70), "de", "b"),
        (None, typical_text, "en", "a"),
        (None, generate_text(4, 60), "en", "é"),
        (None, None, None, None),
        (-7, "É é\u00a0x\u2028y\x85z \x00 \x1c 😀 İ ß " * 12, "fr", "B"),
        (8, long_text, "en", "a"),
        (2**62, replace_words(long_text, [5, 20_000], 0), "en", "b"),
        (9, "a " * 30_000, "en", "b"),
        (10, "a a a a\n\na a a a\n \n \nb\r\nb\n" + "a " * 40, "en", "b"),
    ]


def read_fixture_rows(table: str, scale: str = "sf0.001") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{fixture_data_dir(scale)}/{table}.parquet", columns=list(SCHEMAS[table])
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def corpus_rows(kind: str) -> list[tuple]:
    return {
        "ordinary": lambda: read_fixture_rows("documents"),
        "odd": odd_rows,
        "empty": list,
    }[kind]()


def write_corpus(folder: Path, **tables: Sequence[tuple]) -> str:
    for name, rows in tables.items():
        schema = pa.schema(SCHEMAS[name].items())
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows. Trailing fields are optional."""
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA)


def add_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add `COLLIDING_COLUMNS` and `output_columns`, each with its own name as its value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*COLLIDING_COLUMNS, *output_columns))
    )


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    table = df.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    assert set(row_multiset(table.select(COLLIDING_COLUMNS))) == {COLLIDING_COLUMNS}
