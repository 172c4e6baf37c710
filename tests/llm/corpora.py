"""Small test corpora. All text, personal data and credentials here are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from morrow.sources.small import from_records

_SYLLABLES = "ka lo mi ne su ta ri po zu ve ñá ßö жи 語".split()
# Column names the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "root",
        "original",
        "origin",
        "digest",
        "run",
        "first",
        "size",
        "count",
        "kept",
    ),
    *(
        "hits",
        "scores",
        "score",
        "label",
        "toxic",
        "block",
        "serial",
        "key",
        "version",
        "entities",
    ),
    *("token_ids", "spans", "item_id", "odd.name `quoted`"),
)


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in `text` with newly generated ones."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: null IDs and texts, empty and very long texts, duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, generate_text("long", 250_000)),
        (5, generate_text("twice", 80)),
        (5, generate_text("twice", 80)),
        (6, generate_text("one", 70)),
        (6, generate_text("other", 70)),
        (None, generate_text("nameless", 90)),
        (None, generate_text("twice", 80)),
        (None, None),
        (-(2**63), "É\x00😀 Short"),
        (2**63 - 1, "É\x00😀 sHORT"),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs, adding all `CONFLICTING_COLUMNS`."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    docs_df = from_records(spark, records, "doc_id bigint, text string").repartition(
        partitions
    )
    return docs_df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assign_doc_ids(texts: list[str | None]) -> list[tuple[int, str | None]]:
    return list(enumerate(texts))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic, null-safe order."""
    df = df.select(*columns) if columns else df
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def assert_documents_retained(result_df: DataFrame, expected_rows: list[tuple]) -> None:
    """Assert that `result_df` contains exactly `expected_rows`, with other columns unchanged."""
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted_tuples(result_df) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in expected_rows
    )


def to_string_array(texts: list[str]) -> pa.Array:
    return pa.array(texts, pa.string())
