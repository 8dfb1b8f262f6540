"""Run one job from the command line and write its result as Parquet.

    python -m plantwatch list
    python -m plantwatch run <job> <warehouse-root> <output-folder>

Jobs are the ``(spark, root)`` functions of :mod:`plantwatch.plans`.
"""

from __future__ import annotations

import inspect
import sys

from plantwatch.plans import alerts, capture, dashboard, detection, fitting, health, ingest, streams

MODULES = (fitting, detection, ingest, capture, alerts, dashboard, health, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            head = [p.name for p in params[:2]]
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if fn.__module__ == module.__name__ and head == ["spark", "root"] and rest_defaulted \
                    and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str]) -> int:
    available = jobs()
    if not argv or argv[0] == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if argv[0] != "run" or len(argv) != 4 or argv[1] not in available:
        print(__doc__)
        return 2
    from plantwatch.session import build_session
    spark = build_session()
    available[argv[1]](spark, argv[2]).write.mode("errorifexists").parquet(argv[3])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
