"""Reference SQL (DuckDB dialect) per job name, gathered from beside each job's code.

Each statement reads the landed tables registered as views under their own names.
"""

from __future__ import annotations
from spokewise.sources.landing import (
    APPLY_ALIASES_SQL,
    CLASSIFY_FILES_SQL,
    HEADER_DIALECTS_SQL,
    LIST_FILES_SQL,
    NORMALIZE_COLUMNS_SQL,
    REJECTED_ARCHIVES_SQL,
)

ORACLES: dict[str, str] = {
    "list_files": LIST_FILES_SQL,
    "classify_files": CLASSIFY_FILES_SQL,
    "normalize_columns": NORMALIZE_COLUMNS_SQL,
    "apply_aliases": APPLY_ALIASES_SQL,
    "header_dialects": HEADER_DIALECTS_SQL,
    "rejected_archives": REJECTED_ARCHIVES_SQL,
}
