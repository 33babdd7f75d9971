"""Column expressions for the inventory's rules.

All of these are plain Catalyst expressions, so they run inside whole-stage
codegen and push down wherever the optimizer can push them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowage import schema as S

# Blanks that surround company names in the data: space, tab and no-break space.
_EDGE_BLANKS = "^[ \\t\\u00A0]+|[ \\t\\u00A0]+$"


def trim_blanks(c: Column) -> Column:
    """Remove leading and trailing spaces, tabs and no-break spaces."""
    return F.regexp_replace(c, _EDGE_BLANKS, "")


def same_spelling_loosely(a: Column, b: Column) -> Column:
    """Equal once surrounding blanks are removed and case is ignored."""
    return F.lower(trim_blanks(a)) == F.lower(trim_blanks(b))


def any_of(conds: list[Column]) -> Column:
    return reduce(lambda x, y: x | y, conds) if conds else F.lit(False)


def all_of(conds: list[Column]) -> Column:
    return reduce(lambda x, y: x & y, conds) if conds else F.lit(True)


def check_fails(check: S.Check, c: Column) -> Column:
    """True when a non-null value breaks the range check; a null passes."""
    bad = (c <= 0) if check.strict else (c < 0)
    return F.coalesce(bad, F.lit(False))


def row_breaks_checks(decl: S.TableDecl, prefix: str = "") -> Column:
    return any_of([check_fails(ch, F.col(prefix + ch.column)) for ch in decl.checks])


def row_has_null(columns) -> Column:
    return any_of([F.col(c).isNull() for c in columns])


# What each call needs: whole struct arguments, single struct fields, plain ids.
_WHOLE = {
    S.ADD_PHOTO: ("photo",),
    S.ADD_DISK: ("disk",),
    S.ADD_RAM: ("ram",),
    S.ADD_DISK_AND_PHOTO: ("disk", "photo"),
}
_FIELDS = {
    S.DELETE_PHOTO: ("photo.photo_id",),
    S.ADD_PHOTO_TO_DISK: ("photo.photo_id", "disk_id"),
    S.REMOVE_PHOTO_FROM_DISK: ("photo.photo_id", "disk_id"),
    S.DELETE_DISK: ("disk_id",),
    S.DELETE_RAM: ("ram_id",),
    S.ADD_RAM_TO_DISK: ("ram_id", "disk_id"),
    S.REMOVE_RAM_FROM_DISK: ("ram_id", "disk_id"),
}
_STRUCT_DECL = {"photo": S.TABLES[S.PHOTO], "disk": S.TABLES[S.DISK], "ram": S.TABLES[S.RAM]}
_ID_CHECK = S.Check("id", True)


def needed_values(call: str) -> list[str]:
    """Column paths a call needs, e.g. ``photo.photo_id`` or ``disk_id``."""
    out = []
    for arg in _WHOLE.get(call, ()):
        out += [f"{arg}.{c}" for c in _STRUCT_DECL[arg].columns]
    out += list(_FIELDS.get(call, ()))
    return out


def _check_for(path: str) -> S.Check:
    if "." in path:
        arg, field = path.split(".", 1)
        for ch in _STRUCT_DECL[arg].checks:
            if ch.column == field:
                return ch
        return None
    return _ID_CHECK


def _reason_for(call: str) -> Column:
    paths = needed_values(call)
    has_null = any_of([F.col(p).isNull() for p in paths])
    bad = any_of([check_fails(ch, F.col(p)) for p in paths if (ch := _check_for(p)) is not None])
    return F.when(has_null, F.lit("null_argument")).when(bad, F.lit("bad_value"))


def argument_reason(call_col: str = "call") -> Column:
    """First failure among a call's own arguments: 'null_argument', 'bad_value' or null."""
    expr = None
    for call in S.CALLS:
        branch = F.col(call_col) == call
        expr = F.when(branch, _reason_for(call)) if expr is None else expr.when(branch, _reason_for(call))
    return expr


def call_disk_id() -> Column:
    """The disk a call names: its disk_id argument, else its disk argument's id."""
    return F.coalesce(F.col("disk_id"), F.col("disk.disk_id"))


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
