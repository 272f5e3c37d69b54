"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta to ni na mo ri ya".split(),
    "sv": "sv ör sk jä ll by gr än st öd".split(),
    "zh": "жа зо ше ли ву да ры пе мо ню".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "Two WORDS",
    "12345 !!! ...",
    "ÉCOLE İstanbul ǅ ß ΣΟΦΟΣ",
    "no break em\u0085next\x1cfile\x00nul",
    "é ́ 東京 😀😀 a​b",
    "y" * 70_000,
]

# Output and intermediate column names used by the operators, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "Score lang_pred label row draw keys shard slot position fingerprint component_id root text_hash count _salt "
    "_block piece offset sequence_id terms node a.b"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int = 80, lang: str = "ka") -> str:
    """Generate sentences of random words in a synthetic language."""
    rng, parts = random.Random(seed), []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 2, 3, 4])))
        starts_sentence = not parts or parts[-1].endswith((". ", ".\n"))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(parts).strip()


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only. Return an empty string for None."""
    return (text or "").translate(_TO_LOWER)


def reference_tokenize(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", ascii_lower(text))


def create_documents_table(rows: list[tuple]) -> pa.Table:
    """Create an Arrow table from tuples of ID and text, optionally followed by language, source and length."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from `create_documents_table`, adding columns to test name collisions."""
    documents = spark.createDataFrame(create_documents_table(rows)).repartition(3)
    return documents.withColumns(
        {name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES}
    )


def read_stored_rows(data_dir: Path, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def find_component_roots(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    adjacency = {node: set() for node in nodes}
    roots = {}
    for left, right in edges:
        adjacency[left].add(right)
        adjacency[right].add(left)
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack.extend(adjacency[node])
    return roots
