"""Small synthetic corpora and helpers for the tests."""

import os
import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from castgraph.llm.tokenization import get_tokenizer_path

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
_SYLLABLES = "ka lo mi ren tas vé dun shi pol ür an".split()

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "score",
    "key",
    "row",
    "features",
    "kept",
    "lines",
    "host",
    "ids",
    "a.b",
    "x y",
)

# Edge cases: null, empty, whitespace-only, very short, non-ASCII and repetitive texts.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE  two",
    "one\ttwo\n",
    "Émile\u00a0ÉMILE émile\u2003\x1c \x00 \U0001f600 日本語のテキスト",
    "a" * 40 + " " + "a" * 41 + " " + "a" * 40,
    "same same same same same same same same same same same same",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def words_of(text: str | None, lower_case: bool = True) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing A-Z by default."""
    data = (ascii_lower(text) if lower_case else text or "").encode()
    return [word.decode() for word in data.split()]


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").translate(_ASCII_LOWER)


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple[int | None, str | None]]:
    """Assign ids to the texts and edge cases, then add a duplicate row, duplicate id and null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, generate_text(-1, 30)), (None, texts[0])]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id LONG, text STRING"
) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to test name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over the given columns (all by default)."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def load_reference_tokenizer(name: str) -> Tokenizer:
    """Load the tokenizer directly with the ``tokenizers`` library, for use as a reference."""
    return Tokenizer.from_file(get_tokenizer_path(name))


def get_corpus_dir(scale: str) -> str:
    """Return the directory of generated corpus tables for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
