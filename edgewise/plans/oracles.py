"""DuckDB statements that state what the queries return, kept beside each workload.

Each workload folder has a ``sql`` folder with one statement per query,
named after it. A statement may include another as ``{{name}}``, which is
replaced by that statement in parentheses. The statements read the source
tables as views named after them and serve as independent checks of the
Spark jobs on small inputs.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.glob("*/sql/*.sql"))}


def sql(name: str, _files_cache: dict[str, Path] | None = None) -> str:
    files = _files_cache or _files()
    text = files[name].read_text()

    def expand(m: re.Match) -> str:
        return "(\n" + sql(m.group(1), files) + "\n)"

    return _INCLUDE.sub(expand, text).strip().rstrip(";")


def all_sql() -> dict[str, str]:
    files = _files()
    return {name: sql(name, files) for name in files}
