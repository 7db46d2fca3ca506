"""Expected-result SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file computes one job's result over views named like the
tables.  ``{{other}}`` inside a file is replaced by the body of ``other.sql``
so shared steps (clean readings, feature table) are written once.  The test
suite runs these statements and compares them with the Spark jobs.
"""

from __future__ import annotations

import os
import re

_DIR = os.path.dirname(os.path.abspath(__file__))


def load_sql(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))

    def sub(m):
        return load_sql(m.group(1))

    return re.sub(r"\{\{(\w+)\}\}", sub, body).strip().rstrip(";")


def available() -> list:
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql"))
