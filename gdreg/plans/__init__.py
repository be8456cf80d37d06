"""Ready-made jobs over a folder of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that
write tables or model folders put them under a fresh folder inside the
session's checkpoint root (see ``gdreg.session``) unless given ``out_dir``.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """Standalone SQL (DuckDB dialect) stating what job ``name`` returns.

    The SQL reads the input tables as views named after them; tests run it
    next to the Spark job and compare the rows.
    """
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
