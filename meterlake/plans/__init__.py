"""Jobs: each function reads tables under a root folder, runs one job and
returns its result as a DataFrame.  Parameters have the defaults of the
daily runs; the functions pin the session to UTC.

Many jobs have a ``<job>.sql`` file beside this module: DuckDB SQL over
the same tables that states the job's expected result, used as an
independent check of the Spark plan.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def expected_sql(name: str) -> str:
    """The DuckDB SQL that states what job ``name`` returns."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def expected_sql_names() -> list[str]:
    """Jobs that have expected-result SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def jobs() -> dict:
    """Every job function by name: ``name(spark, root, **parameters)``."""
    import inspect

    from meterlake.plans import benchmark, ingest, manifests, reports, stream, tables, weather

    found = {}
    for module in (ingest, reports, stream, tables, weather, manifests, benchmark):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(sig.parameters)[:2] == ["spark", "root"]
                    and sig.return_annotation in ("DataFrame", "'DataFrame'")):
                found[name] = fn
    return found


def writers() -> dict:
    """Every job that writes to a target, by name: ``name(spark, root, target, **parameters)``."""
    import inspect

    from meterlake.plans import writing as module

    return {name: fn for name, fn in inspect.getmembers(module, inspect.isfunction)
            if list(inspect.signature(fn).parameters)[:3] == ["spark", "root", "target"]}
