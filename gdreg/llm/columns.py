"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gdreg.session import work_dir

#: Characters that separate words: ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often body uses it.

    A plain Python variable would repeat the expression at each use, and inside
    another array function once for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def replace_columns(df: DataFrame, **new: Column) -> DataFrame:
    """Append the columns ``new``; an input column of the same name gives way.

    Names are compared as Spark compares them, without regard to case.
    """
    taken = {name.lower() for name in new}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *[column.alias(name) for name, column in new.items()])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work area and read it back.

    This cuts the lineage: later steps read finished files and need not repeat
    earlier work when an executor is lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
