"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each ``sql/<job>.sql`` file computes one job's result directly, over the
input tables registered as views under their names.  They are deliberately
naive (cross joins with the lambda grid, window ranks over whole strata) and
serve as independent checks of the Spark jobs on small data.  A few blocks
shared by several statements live in their own files and are spliced in where
a statement says ``@block@``.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")

# Blocks spliced into other statements rather than run on their own.
SHARED_BLOCKS = ("model_rows", "bias_fit", "enriched_split", "rating_line_fields",
                 "movie_line_fields")

_PLACEHOLDER = re.compile(r"@([a-z_]+)@")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as handle:
        return handle.read().strip()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def splice_blocks(text: str) -> str:
    """Replace every ``@block@`` of a statement with the shared block's text."""
    for _ in range(3):
        text = _PLACEHOLDER.sub(lambda m: _strip_comments(_read(m.group(1))), text)
    return text


def reference_sql(name: str) -> str:
    """The complete statement for job ``name``, shared blocks spliced in."""
    return splice_blocks(_read(name))


def statement_from_file(path: str) -> str:
    """A statement kept in another folder, shared blocks spliced in."""
    with open(path, encoding="utf-8") as handle:
        return splice_blocks(handle.read().strip())


def reference_sql_names() -> list[str]:
    names = [f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql")]
    return sorted(n for n in names if n not in SHARED_BLOCKS)


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in reference_sql_names()}
