"""Synthetic text and document builders for the corpus tests. No real text is used."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()

# Names that the operators use for their internal columns.
CONFLICTING_COLUMN_NAMES = "row key size rank copies digest node count draw block distance content canonical possible".split()

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def generate_text(seed: object, num_words: int = 120) -> str:
    """Generate sentences of random words, four sentences per line."""
    rng, parts = random.Random(str(seed)), []
    for index in range(num_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        separator = ".\n" if index % 40 == 39 else ". " if index % 10 == 9 else " "
        parts.append((word.capitalize() if index % 10 == 0 else word) + separator)
    return "".join(parts).strip()


def replace_random_words(text: str, num_replacements: int, seed: object) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = "".join(rng.choices(SYLLABLES, k=5))
    return " ".join(words)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    records = [
        dict(
            zip(
                DOCUMENT_SCHEMA.names,
                (*row, *("en", "web")[len(row) - 2 :]),
                strict=True,
            )
        )
        for row in rows
    ]
    return (
        spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))
        if records
        else empty_documents_df(spark)
    )


def empty_documents_df(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "doc_id bigint, text string, lang string, source string"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal column names, plus one whose name needs quoting."""
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMN_NAMES, "a.b c")}
    )
