"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricedesk.specs import build_spec_sql

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé xi yo zü".split()
_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row row_key words size key copies group side line removed shard score content".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text with random words."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = random_text(rng, 1)
    return " ".join(tokens)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blanks, very long text, a duplicate row and a duplicate id."""
    rng = random.Random(0)
    duplicate_row = (7, random_text(rng, 30), "web")
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n\r ", "web"),
        (4, "one", "books"),
        (5, "\n".join(random_text(rng, 300) for _ in range(100)), "books"),
        (6, "x" * 3_000 + " 😀 漢字 \x00", None),
        duplicate_row,
        duplicate_row,
        (8, random_text(rng, 20), "web"),
        (8, random_text(rng, 25), "web"),
        (None, random_text(rng, 15), "web"),
        (None, None, None),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows and add ``CONFLICTING_COLUMNS``."""
    records = [dict(zip(_DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows]
    docs = spark.createDataFrame(pa.Table.from_pylist(records, _DOCUMENT_SCHEMA))
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def read_sample_rows(sample_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(sample_dir, f"{table}.parquet")).to_pylist()


def run_reference_sql(data_dir: str, table: str, spec_name: str) -> pa.Table:
    """Run the named reference SQL in DuckDB against ``table`` in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
        return conn.sql(build_spec_sql(spec_name)).to_arrow_table()


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node id to the smallest id in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.search("Python|Pandas|InArrow", plan) is not None
