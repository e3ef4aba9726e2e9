"""Reference SQL (DuckDB dialect) stating what each job returns.

The SQL reads the landed tables registered as views under their own names.
``clean_reviews.sql`` and ``clean_metadata.sql`` define the clean tables as
common table expressions; each ``<job>.sql`` file is the body of one job.
Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources

_PREFIX_FILES = ("clean_reviews.sql", "features.cte", "clean_metadata.sql")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def _ctes() -> str:
    return ",\n".join(_read(n).strip() for n in _PREFIX_FILES)


def prefix() -> str:
    """WITH clause defining clean_reviews, features and clean_metadata."""
    return "WITH " + _ctes() + "\n"


def statement(job: str) -> str:
    """Full SQL of one job; a body with its own WITH clause is merged into
    the shared one."""
    body = _read(f"{job}.sql").lstrip()
    upper = body.upper()
    if upper.startswith("WITH RECURSIVE"):
        return "WITH RECURSIVE " + _ctes() + ",\n" + body[len("WITH RECURSIVE"):].lstrip()
    if upper.startswith("WITH"):
        return "WITH " + _ctes() + ",\n" + body[len("WITH"):].lstrip()
    return prefix() + body


def reference_sql() -> dict[str, str]:
    names = sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                   if p.name.endswith(".sql") and p.name not in ("clean_reviews.sql", "clean_metadata.sql"))
    return {n: statement(n) for n in names}
