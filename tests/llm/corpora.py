"""Small synthetic test corpora, with text generated from random syllables."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ré", "vo", "pi", "dru", "schö", "an"]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "key",
    "score",
    "name",
    "blocks",
    "removed",
    "words",
    "fingerprint",
    "count",
    "row",
]


def words(rng: random.Random, count: int, syllables=SYLLABLES) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, word_count: int, syllables=SYLLABLES) -> str:
    return " ".join(words(rng, word_count, syllables))


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    """Return ``text`` with ``count`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), count):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Build rows covering text and id edge cases.

    Includes null, empty, blank and very long texts; null, duplicate and extreme ids; and an exact
    duplicate row.
    """
    rng = random.Random(0)
    duplicate_row = (9005, generate_text(rng, 70))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, generate_text(rng, long_text_words)),
        (9004, "ÀB 漢字 😀 \x00 İ\xa0x"),
        duplicate_row,
        duplicate_row,
        (9006, generate_text(rng, 60)),
        (9006, generate_text(rng, 80)),
        (None, generate_text(rng, 50)),
        (None, None),
        (-(2**63), generate_text(rng, 40)),
        (2**63 - 1, generate_text(rng, 45)),
    ]


def table(spark, rows, id_column="doc_id"):
    """Create a DataFrame of (id, text) rows in up to three partitions, with conflicting columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        id_column: pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    df = spark.createDataFrame(pa.table(columns)).coalesce(3)
    return df.withColumns(
        {name: lit(None).cast("string") for name in CONFLICTING_COLUMNS}
    )
