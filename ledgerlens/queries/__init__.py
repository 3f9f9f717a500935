"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

See ``sources.tables`` for the directory layout. If a query can be expressed in SQL, its module
defines the reference SQL in a constant named ``<QUERY_NAME>_SQL``.
"""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerlens.queries import (
    audits,
    benford,
    duplicates,
    exports,
    fuzzy_matching,
    id_matching,
    profiles,
    reconciliation,
    reporting,
    risk,
    streams,
)

QUERY_MODULES = (
    audits,
    exports,
    id_matching,
    fuzzy_matching,
    reconciliation,
    duplicates,
    benford,
    risk,
    profiles,
    reporting,
    streams,
)

CATALOG: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or ``None`` if it has none."""
    return getattr(sys.modules[CATALOG[name].__module__], f"{name.upper()}_SQL", None)
