"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import table

# Column names that the operators use internally, for testing name collisions.
COLLIDING_COLUMNS = """
    doc count first term position score size shard draw quota plan piece number leader own_key
    listed_key new_text verdict fingerprint section vector list host rank _salt a.b""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(
    rng: random.Random, num_words: int, syllables: str = "ka to mi ru se na lo pe vi du"
) -> str:
    """Generate ``num_words`` random words of two to four syllables each."""
    syllable_choices = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_choices, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long text, duplicate rows and ids, and null ids."""
    rng = random.Random(first_id)
    duplicate_text = random_text(rng, 50)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "É\u00a0ß 😀 x\x00y",
        random_text(rng, 90_000),
        duplicate_text,
    ]
    return [
        *enumerate(texts, first_id),
        (first_id + 5, duplicate_text),
        (first_id + 5, random_text(rng, 50)),
        (None, random_text(rng, 50)),
        (None, random_text(rng, 50)),
        (None, None),
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, lit("extra")))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create documents with id, text, ``extra_schema`` and ``COLLIDING_COLUMNS`` in up to 3 partitions."""
    return with_colliding_columns(
        table(spark, f"doc_id long, text string{extra_schema}", rows).coalesce(3)
    )


def sorted_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
