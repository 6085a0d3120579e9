"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from barframe.sources.literals import create_local_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
SYLLABLES = ("ba", "ko", "ri", "mu", "tel", "san", "do", "vi", "ne", "lor")
# Names that the operators use for their internal helper columns.
CONFLICTING_COLUMNS = (
    "_row",
    "_key",
    "_salt",
    "_serial",
    "_hash",
    "_lot",
    "words",
    "digest",
    "a.b c",
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_local_df(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with helper columns and ``names``, plus a non-orderable map."""
    extra_columns = {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *names)}
    return docs.withColumns({**extra_columns, "tags": create_map(lit("k"), lit(1))})


def assert_extra_columns_preserved(rows: Iterable) -> None:
    for row in rows:
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"mine"} and row.tags == {
            "k": 1
        }


def random_text(seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate a text of random words with two to four syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words of the text with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def smallest_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def count_rows_by(rows: Iterable, *columns: str) -> Counter:
    """Count the rows for each combination of values in ``columns``."""
    return Counter(tuple(row[name] for name in columns) for row in rows)


def uses_python_worker(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
