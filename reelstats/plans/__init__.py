"""End-to-end jobs over a folder of the service's tables.

Every job takes ``(spark, base)`` -- ``base`` is the folder holding
``<table>.parquet`` files -- plus optional parameters, and returns a
DataFrame. Jobs that write (reports, models, cleaned files, stream sinks)
put their output in a fresh run folder under the session's work root unless
given ``out``. A ``<job>.sql`` file beside a job module is DuckDB SQL over
the same tables that states what the job returns; the tests compare the two.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The DuckDB statement that defines the result of job ``name``.

    ``{{other}}`` in a file stands for the statement of another job.
    """
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda found: "\n" + reference_sql(found[1]) + "\n", text)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
