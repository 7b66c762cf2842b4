"""Named queries over the platform's tables and the batch jobs that write them.

Every query is a function ``(spark, root) -> DataFrame`` that reads the
tables under ``root`` (``<root>/<table>.parquet``). Where a query's result can
be stated in SQL, the SQL sits beside it as a ``.sql`` file over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_statement(name: str) -> str:
    """The SQL statement of a query, read from ``<name>.sql`` beside the plans."""
    return (_HERE / f"{name}.sql").read_text()


def statement_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
