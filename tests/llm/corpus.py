"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_arrow_table
from waybill.llm.tables import BENCHMARK, CONVERSATIONS, DOCUMENTS, LABELS, PAGES
from waybill.sources.folders import literal_rows

TABLES = (DOCUMENTS, LABELS, BENCHMARK, PAGES, CONVERSATIONS)

_SYLLABLES = "ba be ca co da de fa fo ga ha he ka la le ma me na no pa pe ra re sa se ta te va wa ve zu".split()


def prose(seed: object, words: int = 80) -> str:
    """Generate sentences of random pseudo-words. The output is deterministic for a given seed."""
    rng = random.Random(str(seed))
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, words, 9)
    )


def make_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return literal_rows(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        "doc_id bigint, text string",
    )


def write_corpus(output_dir: Path, **rows_by_table: list[dict]) -> str:
    """Write every corpus table as Parquet. Tables that are not passed in are written empty."""
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table.name, [])),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def uses_python_udf(df) -> bool:
    """Return whether the DataFrame's physical plan sends rows to a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
