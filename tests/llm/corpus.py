"""Helpers for building and checking small test corpora. All text, including the invalid UTF-8, is synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.comparing import get_physical_plan
from tests.datasets import create_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta", "ri", "sa"],
    "bb": ["sch", "ung", "ver", "ein", "ür", "keit", "zw"],
    "cc": ["до", "на", "ст", "ов", "ри", "ек", "жи"],
}
# Names the operators use for intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    *"row doc node key group component version lines words size weight offset fields overlap".split(),
    *"values gaps candidates path kept count source_no laps _draw _slice _length _doc_id_match a.b".split(),
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lowercase(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts`` with sequential IDs starting at 0."""
    return create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)],
    )


def create_invalid_utf8_document(spark) -> DataFrame:
    """Create a single three-word document whose second word is invalid UTF-8."""
    return documents(spark, [""]).withColumn(
        "text", lit(b"one \xff\xc3 three").cast("string")
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns likely to cause name collisions, each holding its own name as a literal."""
    return df.select(
        "*",
        *[lit(name).alias(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)],
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    assert max(Counter(name.lower() for name in rows[0].__fields__).values()) == 1


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def assert_no_shuffle(df: DataFrame) -> None:
    assert "Exchange" not in get_physical_plan(df)


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("EvalPython|InPandas|InArrow", get_physical_plan(df))
