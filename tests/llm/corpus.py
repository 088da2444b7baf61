"""Helpers for building small synthetic test corpora."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

SYLLABLES = {
    "north": ["sk", "ald", "orn", "vik", "ulf", "hei", "mr", "ång", "sto", "ek"],
    "south": ["la", "mi", "ona", "que", "rri", "ción", "do", "be", "ue", "ta"],
    "east": ["ши", "ка", "но", "ва", "ли", "ст", "ре", "ой", "ду", "мя"],
}
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "12 345 !?",
    "a",
    "  two  spaces \n\n a\u00a0b\u2003c \x1c \x00 end ",
    "ΣΊΣΥΦΟΣ İstanbul e\u0301 ﬁ 漢字かな \U0001f3ca\U0001f3ca",
    "It's <|endoftext|>, isn't<|ENDOFTEXT|> it'! <s> <0x41>",
    "x" * 3_000,
]


def prose(seed: int, num_words: int, lang: str = "north") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text, lang, source) tuples. The last two fields are optional."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .withColumn("n_chars", length("text").cast("bigint"))
        .repartition(3)
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("clash") for name in names})


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
