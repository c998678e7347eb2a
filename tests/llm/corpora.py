"""Small synthetic corpora for the tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import collect_rows

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CLASHING_NAMES = """
    before block cluster copies count cut drawn epoch good item kept listed_id n_tokens passages
    position quality rank removed_words set set_id shard size tokens vector virtual_slot words
""".split()


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate pseudo-random words. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    syllables = (
        "an ble co de en fi ga hu ill jo ka le mo nu or pé qui ra st tion".split()
    )
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def paragraph(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def edited(words: list[str], positions) -> str:
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(words)
    )


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or formatted like a navigation menu."""
    words = generate_words(seed, n_words)
    return ["!! ".join(words).upper(), "### ".join(words), " | ".join(words)][seed % 3]


ODD_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two\twords",
    "two  words\n",
    "É non breaking   \x00 \x1c 😀 İ K",
    "é non breaking   \x00 \x1c 😀 İ K",
    "x" * 100_000,
    "x" * 99_999 + "y",
    "la " * 3_000,
    "a line\n\n \na line\na line\r\n" + "#*$%&|<> " * 3,
    paragraph(1, 30_000),
    edited(generate_words(1, 30_000), {7, 20_000}),
]


def document_table(
    texts: list[str | None], sources: list[str | None] | None = None
) -> pa.Table:
    sources = sources or [(None, "a", "a", "a", "b")[n % 5] for n in range(len(texts))]
    lengths = [text and len(text) or None for text in texts]
    ids = list(range(len(texts)))
    return pa.table(
        [ids, texts, [None] * len(texts), sources, lengths], schema=DOCUMENTS
    )


def documents(spark: SparkSession, texts: list[str | None], sources=None) -> DataFrame:
    """Create a DataFrame with one document per text, using the list index as ``doc_id``."""
    return spark.createDataFrame(document_table(texts, sources))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CLASHING_NAMES, "dotted.name"]}
    )


def write_documents(
    data_dir: Path, texts: list[str | None], quality: list[int | None] = ()
) -> str:
    pq.write_table(document_table(texts), data_dir / "documents.parquet")
    labels_schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    columns = [list(range(len(quality))), quality]
    pq.write_table(pa.table(columns, schema=labels_schema), data_dir / "labels.parquet")
    return str(data_dir)


def assert_columns_match_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Run ``sql`` on the documents in ``data_dir`` and assert ``df`` matches on its columns."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql).order("doc_id")
        assert collect_rows(df, *expected.columns) == expected.fetchall()
