"""Path parsing: folder labels, training-set layout and suffixes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folder_label(path: Column | str) -> Column:
    """The second-to-last '/'-separated part of a path, exactly as stored.

    Null when the path holds no '/'. '/d/cat/a.jpg' gives 'cat', '/x.jpg'
    gives '' and 'x.jpg' gives null.
    """
    p = _col(path)
    return F.when(F.instr(p, "/") > 0,
                  F.substring_index(F.substring_index(p, "/", -2), "/", 1))


def _below(path: Column, root: str) -> Column:
    """The part of ``path`` after ``root + '/'``."""
    prefix = root.rstrip("/") + "/"
    return F.substring(path, len(prefix) + 1, F.length(path))


def under_root(path: Column | str, root: str) -> Column:
    """True when the path starts with ``root + '/'`` (pushed down to Parquet)."""
    return _col(path).startswith(root.rstrip("/") + "/")


def two_levels_below(path: Column | str, root: str) -> Column:
    """True for ``root/<label>/<name>`` with label and name non-empty and free of '/'."""
    p = _col(path)
    rest = _below(p, root)
    slash = F.instr(rest, "/")
    name = F.substring(rest, slash + 1, F.length(rest))
    return (under_root(p, root) & (slash > 1) & (F.length(name) > 0)
            & (F.instr(name, "/") == 0))


def label_below(path: Column | str, root: str) -> Column:
    """The folder directly below ``root`` (the class of a training file)."""
    return F.substring_index(_below(_col(path), root), "/", 1)


def ends_with_any(path: Column | str, suffixes: Sequence[str]) -> Column:
    """Case-sensitive suffix test with no implied dot; an empty list keeps nothing."""
    p = _col(path)
    if not suffixes:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [p.endswith(s) for s in suffixes])


def file_extension(path: Column | str) -> Column:
    """Part of the file name after its last '.', exact case; '' when there is none."""
    name = F.substring_index(_col(path), "/", -1)
    return F.when(F.instr(name, ".") > 0, F.substring_index(name, ".", -1)).otherwise(F.lit(""))
