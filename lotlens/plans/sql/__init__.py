"""DuckDB reference SQL for the jobs, one ``<query>.sql`` file per job.

Each file states, over the delivered tables registered as views under their own
names, what its job returns.  The tests run the job on Spark and the SQL on
DuckDB over the same folder and compare the results.  Shared sub-queries (the
purchase history, for one) are ``_<name>.sql`` files spliced in as CTEs with a
``{{name}}`` placeholder.
"""

from __future__ import annotations

import os
import re

_DIR = os.path.dirname(__file__)


def _raw(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def _expand(text: str, subst: dict[str, str]) -> str:
    def repl(m: re.Match) -> str:
        part, _, source = m.group(1).partition("@")
        inner = dict(subst)
        if source:
            inner["master"] = source
        name = inner.pop(part, part)
        return "(" + _expand(_raw("_" + name).strip().rstrip(";"), inner) + ")"

    return re.sub(r"\{\{([\w@]+)\}\}", repl, text)


def render(name: str) -> str:
    """The SQL of one query with its shared sub-queries spliced in.

    ``{{part}}`` splices ``_part.sql``; ``{{part@source}}`` splices it with every
    use of the purchase history inside it (``{{master}}``) read from ``_source.sql``.
    """
    return _expand(_raw(name), {}).strip().rstrip(";")


def render_text(text: str) -> str:
    """Reference SQL given as text, with the shared sub-queries spliced in."""
    return _expand(text, {}).strip().rstrip(";")


def oracle_queries() -> dict[str, str]:
    """Every query with reference SQL, by name."""
    names = sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql") and not f.startswith("_"))
    return {n: render(n) for n in names}
