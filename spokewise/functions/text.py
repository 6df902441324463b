"""Column expressions for CSV text: splitting lines, header names and field cleaning.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# Field texts that mean "missing" in the published files (compared exactly).
NULL_TOKENS = ("", "NULL", "NA", "N/A")

# One CSV field after the start of the line or a comma: either a quoted field
# (doubled quotes inside) or a run of non-comma characters. The first form takes a quoted
# field without keeping places to return to, which long fields would overflow the stack
# with; the second is for a field whose last quotes are doubled and never closed.
_CSV_FIELD = r'(?:^|,)("[^"]*+(?:""[^"]*+)*+"|"[^"]*+(?:""[^"]*+)*"|[^,]*)'

# Canonical column name -> header names (after normalization) that mean it.
# These are the published dialects' names and must stay as they are.
TRIP_ALIASES: dict[str, tuple[str, ...]] = {
    "start_date": ("started_at", "trip_start_time", "starttime"),
    "end_date": ("ended_at", "trip_stop_time", "stoptime"),
    "start_station_code": ("start_station_id", "start_station_number", "from_station_id", "emplacement_pk_start"),
    "end_station_code": ("end_station_id", "end_station_number", "to_station_id", "emplacement_pk_end"),
    "name": ("start_station_name", "start_station", "from_station_name"),
    "end_name": ("end_station_name", "end_station", "to_station_name"),
    "code": ("pk",),
}

REQUIRED_TRIP_COLUMNS = ("start_date", "end_date")


def alias_lookup(aliases: dict[str, tuple[str, ...]] | None = None) -> dict[str, str]:
    """Flatten a canonical -> aliases map into alias -> canonical."""
    aliases = TRIP_ALIASES if aliases is None else aliases
    return {alias: canonical for canonical, names in aliases.items() for alias in names}


def strip_bom(col: Column) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(col, "^" + BOM, "")


def unquote(field: Column) -> Column:
    """Undo CSV quoting of one field: drop the outer quotes, turn "" into "."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    body = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(field)


def split_csv(line: Column) -> Column:
    """Split one CSV record into its unquoted fields (array<string>).

    Lines without a quote take the fast path of a plain split; the others are
    tokenized with a regular expression that honours quoted commas, doubled
    quotes and line breaks inside quotes. An empty field stays ''.
    """
    plain = F.split(line, ",", -1)
    quoted = F.transform(F.regexp_extract_all(line, F.lit(_CSV_FIELD), 1), unquote)
    return F.when(F.instr(line, '"') == 0, plain).otherwise(quoted)


def null_token(col: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null for an exact missing-value token, the text unchanged otherwise."""
    return F.when(col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)


def normalize_name(col: Column) -> Column:
    """Header name normalization: lower case; each space, '-' and '.' becomes '_'."""
    return F.translate(F.lower(col), " -.", "___")


def conform_name(col: Column, aliases: dict[str, tuple[str, ...]] | None = None) -> Column:
    """Map a normalized header name to its canonical name; unknown names pass through.

    ``aliases`` adds to the standard map and wins over it.
    """
    pairs = []
    for alias, canonical in (alias_lookup() | alias_lookup(aliases or {})).items():
        pairs += [F.lit(alias), F.lit(canonical)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), col)


def clean_code(col: Column) -> Column:
    """Station code text: an all-zero decimal fraction is dropped ('7015.0' -> '7015')."""
    return F.regexp_replace(col, r"^(-?\d+)\.0+$", "$1")


def field(fields: Column, names: Column, name: str) -> Column:
    """The value of column ``name`` in a record, found by header name (null if absent)."""
    return F.get(fields, F.array_position(names, F.lit(name)).cast("int") - 1)


def as_double(col: Column) -> Column:
    """Text to double, null when it is not a number."""
    return col.try_cast("double")
