"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ordermart.llm.encoding import ID_TYPE, resolve_tokenizer_path

# Names that collide with the operators' output or intermediate columns, or that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "rank",
        "count",
        "host",
        "digest",
        "leader",
        "lot",
        "masked",
        "value",
        "size",
    ),
    *(
        "spans",
        "Score",
        "kept",
        "fingerprint",
        "n_words",
        "n_tokens",
        "shard",
        "offset",
        "ids",
    ),
    *("_id", "_salt", "_hash", "_slice", "_position", "dotted.name"),
)


def make_text(num_words: int, seed: int, words_per_line: int = 12) -> str:
    rng = Random(seed)
    words = [
        "".join(rng.choices("aeioulmnrst", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )


LONG_TEXT = make_text(190_000, seed=0)

EDGE_CASE_ROWS = [
    (1, make_text(60, 1)),
    (1, make_text(60, 1)),
    (1, make_text(70, 2)),
    (2, None),
    (3, ""),
    (4, " \t\n\v\f\r "),
    (None, make_text(50, 3)),
    (None, None),
    (5, "One"),
    (6, "Ünï  çödé 漢字 😀 x\n\n \x00 <|endoftext|> it's"),
    (-7, make_text(60, 1)),
    (2**62, LONG_TEXT),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    rows = [(*row, None)[:3] for row in rows]
    ids, texts, sources = ([row[i] for row in rows] for i in range(3))
    table = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(
            [None if text is None else "en" for text in texts], pa.string()
        ),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(table))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, optionally projected to ``columns``."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def sample_rows(data_dir: str, table: str = "documents") -> list[tuple]:
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict().values()
    return list(zip(*columns))


@cache
def plain_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def plain_ids(text: str | None) -> list[int]:
    return plain_tokenizer().encode(text or "", add_special_tokens=False).ids


def decode_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, ID_TYPE).tolist()
