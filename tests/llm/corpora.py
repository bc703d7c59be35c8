"""Helpers for building small test corpora. All generated text, including junk, is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_folder

SYLLABLES = {
    "ka": "ka ki ku na ni no ta to shi ra".split(),
    "ro": "sch ber ung ein tz ö lich ge pf ver".split(),
    "ру": "да не ко ст ов ра ль ни ть ю".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "İstanbul ẞ 😀   漢字\r\n\x00",
    "a" * 3000,
    "ab " * 900,
]

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row size bytes lines line place key start end spans kept removed slice stream draw target "
    "positions position epoch tokens digest cell label score doc_key text_hash vector shard ids"
).split()


def prose(seed: int, words: int, language: str = "ka") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def junk(seed: int, words: int) -> str:
    return " ".join(word.upper() + "$$$" for word in prose(seed, words).split())


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace randomly chosen words in the text with newly generated ones."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.getrandbits(30)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
):
    column_names = [field.split()[0] for field in schema.split(", ")]
    columns = {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    if not rows:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(pa.table(columns), schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def load_test_table(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_folder(scale)}/{table}.parquet").to_pylist()
