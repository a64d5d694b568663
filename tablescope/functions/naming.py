"""Column names: quoting for Spark and unique header names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """A column reference that Spark reads literally, dots and all."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quoted(name))


def unique_header_names(names: Sequence[str | None]) -> list[str]:
    """Header names made unique from left to right.

    An empty name becomes 'Unnamed: P' for its 0-based position P. A name
    given before gets '.k', the smallest k >= 1 that makes a name neither in
    the header nor given before: 'a,a,a.1' becomes 'a', 'a.2', 'a.1'.
    """
    filled = [n if n else f"Unnamed: {p}" for p, n in enumerate(names)]
    in_header = set(filled)
    given: set[str] = set()
    out = []
    for name in filled:
        if name in given:
            k = 1
            while f"{name}.{k}" in in_header or f"{name}.{k}" in given:
                k += 1
            name = f"{name}.{k}"
        given.add(name)
        out.append(name)
    return out
