"""Small test corpora. All texts here and in the tests are synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = (
    "ba be da do fi fo ka ki la lu ma me na no pa pi ra ro sa se ta tu va vo".split()
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that the operators use for intermediate or output columns.
CLASHING_COLUMNS = """row side doc key hash size bucket page shard n_bytes words sketch score secrets piece
    queue row_key position epoch first removed_lines is_removed detections component""".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows(
    long_text_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with null ids and texts, blank and very long texts, and duplicate ids and rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\n"),
        (4, "one"),
        (5, generate_text(5, long_text_words)),
        (6, generate_text(6, 40)),
        (6, generate_text(6, 40)),
        (7, generate_text(7, 40)),
        (7, generate_text(8, 40)),
        (None, generate_text(9, 40)),
        (None, None),
        (-8, "Ünïcödé İK 日本語 😀 text\x00 with a null byte"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 2
) -> DataFrame:
    schema = "doc_id long, text string" + (
        ", source string" if rows and len(rows[0]) > 2 else ""
    )
    return spark.createDataFrame(rows, schema).coalesce(num_partitions)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit("mine") for name in CLASHING_COLUMNS}
    return docs.withColumns(extra_columns | {"a.b": F.create_map(F.lit(1), F.lit(2))})


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
