"""Reference SQL (DuckDB dialect) stating what some jobs return, used as a test oracle.

Each <job>.sql file beside this module is one query over views named after
the input tables.  A line '-- with: <name>' is replaced by the common table
expressions of <name>.sql (shared routing and landing steps).
"""

from __future__ import annotations

import os
import re

HERE = os.path.dirname(__file__)
_WITH = re.compile(r"^-- with: (\w+)\s*$", re.M)


def _read(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def _block(name: str) -> str:
    lines = [ln for ln in _read(name).splitlines() if not ln.startswith("--")]
    return "\n".join(lines).strip() + ","


def _expand(text: str) -> str:
    return _WITH.sub(lambda m: _block(m.group(1)), text)


def reference_queries() -> dict[str, str]:
    out = {}
    for fn in sorted(os.listdir(HERE)):
        if fn.endswith(".sql") and not fn.startswith("common_"):
            out[fn[:-4]] = _expand(_read(fn[:-4]))
    return out
