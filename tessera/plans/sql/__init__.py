"""Expected-result SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the job whose result it states, and reads the input
tables as views under their own names.  Tests run them with DuckDB and compare
with the Spark jobs.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def expected_sql() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
