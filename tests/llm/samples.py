"""Helpers for building small test corpora. All test text is synthetic, including insults and obfuscated spellings."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345 !!",
    "It's  two  spaces ,\n\n and they'll   trail  ",
    "naïve 日本語 の 文 😀 🚀\N{NO-BREAK SPACE} wide\N{EM SPACE} \N{IDEOGRAPHIC SPACE}\n gaps\x85 \x00 \x1f end",
    "before <|endoftext|> after<|endoftext|>",
    "unbroken" * 3_000,
    "a long line of words.\n" * 5_000,
]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]
    return spark.createDataFrame(
        pa.table({name: [row[i] for row in rows] for i, name in enumerate(names)}),
        schema,
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(spark, list(enumerate(texts)), "doc_id long, text string")


def random_words(
    rng: random.Random,
    count: int,
    syllables: str = "ba de fi go ku la me ni po ru sa te",
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(count)
    ]


def random_sentence(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words)).capitalize() + "."


def replace_random_words(
    rng: random.Random, words: list[str], n_replacements: int
) -> list[str]:
    indices = rng.sample(range(len(words)), min(n_replacements, len(words)))
    return [
        f"new{rng.randrange(10**6)}" if i in indices else word
        for i, word in enumerate(words)
    ]
