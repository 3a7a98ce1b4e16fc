"""Named jobs: each reads a folder of tables and returns its result as a DataFrame.

Every job takes ``(spark, folder)``; the folder holds one ``<table>.parquet``
per table.  Jobs that write tables or keep checkpoints place them under the
session's checkpoint folder (see ``streamtally.session.work_root``).
"""

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip()


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what job ``name`` returns, used to test it.

    ``{{part}}`` marks shared text kept in ``sql/_part.sql`` (common CTEs and
    the UTF-8 repair expression); it is expanded until none is left.
    """
    text = _read(name)
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        text = text[:start] + _read("_" + text[start + 2:end]) + text[end + 2:]
    return text


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))
