"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

Docs = list[tuple[int | None, str | None]]

_SYLLABLES = "ba ne ri so tu ka lé mo phi ñu dra vel quo sch ig un ta ör ex wy".split()
# Column names that the operators also use internally, for testing name collisions.
CONFLICTING_COLUMNS = "score row_key shard slot spans ids kept bucket copy count stays source component_id carried_0 a.b".split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 3, 3, 4))))
        for _ in range(count)
    ]


def make_prose(n_words: int, seed: int) -> str:
    separators = {0: ".\n", 11: ". ", 17: ", ", 23: ". "}
    return "".join(
        word + separators.get((i + 1) % 31, " ")
        for i, word in enumerate(words(n_words, seed))
    ).rstrip()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` random words with tokens that are unique to the seed and position."""
    tokens = text.split(" ")
    for i in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[i] = f"edit{seed}x{i}"
    return " ".join(tokens)


def make_edge_case_docs() -> Docs:
    """Return null and duplicate ids, duplicate rows, and null, empty, blank, special-character and very long texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "x"),
        (9005, "😀 𝔘ñí\x00code and spaces ▁ <s> <|endoftext|>\n\n\n  it's İSTANBUL"),
        (9006, make_prose(150_000, 9006)),
        (9007, "a" * 20_000),
        (9008, make_prose(40, 9008)),
        (9008, make_prose(40, 9008)),
        (9009, make_prose(40, 9009)),
        (9009, make_prose(40, 9010)),
        (None, make_prose(40, 9008)),
        (None, None),
        (-(2**63), make_prose(30, 9011)),
        (2**63 - 1, make_prose(30, 9011)),
    ]


def documents(spark: SparkSession, rows: Docs, clashing: bool = True) -> DataFrame:
    """Create a multi-partition documents DataFrame, adding ``CONFLICTING_COLUMNS`` if ``clashing`` is true."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = {
        name: when(col("doc_id") % 2 == 0, name)
        for name in CONFLICTING_COLUMNS
        if clashing
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def to_sorted_tuples(rows: DataFrame | list) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows if isinstance(rows, list) else rows.collect()), key=repr
    )
