"""Small test corpora covering edge cases. All texts are synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two words",
    "three  SHORT\nwords",
    "1234 ... !!!",
    "It's they'll  we've 'quoted' ''s x's!'s",
    "a  <|endoftext|>b<|startoftext|> <|endoftext",
    "ÉCOLE école İstanbul ΣΑΣ क़, 漢字、かな 😀😀 a  b  c \x00 \x85 \x1c x",
    "tail  \n\n",
    "x" * 5000,
    "spam " * 3000,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "score",
    "lang_pred",
    "n_words",
    "n_tokens",
    "matches",
    "labels",
    "terms",
    "fingerprint",
    "component_id",
    "root",
    "part",
    "rank",
    "order",
    "offset",
    "length",
    "band",
    "host",
    "path",
    "quality",
    "keep",
    "payload",
    "_part",
)

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "th er on an re he in ed nd ha at en es of or nt ea ti",
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return (
        " ".join(
            "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(num_words)
        ).capitalize()
        + "."
    )


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER_ASCII)
    )


def whitespace_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    docs = spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(2)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def build_edge_case_rows(extra_texts=()) -> list[tuple]:
    """Return (doc_id, text) rows for the edge cases and `extra_texts`, plus a duplicate and a row with a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, *extra_texts]))
    return [*rows, rows[4], (None, "A text without an id")]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
