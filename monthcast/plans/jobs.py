"""Write job results as Parquet tables: ``python -m monthcast.plans.jobs --tables DIR --out DIR NAME...``."""

from __future__ import annotations

import argparse

from ..session import build_session
from . import ingest, queries

JOBS = {
    name: getattr(mod, name)
    for mod in (queries, ingest)
    for name in dir(mod)
    if not name.startswith("_") and callable(getattr(mod, name)) and getattr(getattr(mod, name), "__module__", "") == mod.__name__
}


def write(spark, tables: str, out: str, names: list[str], mode: str = "overwrite") -> None:
    for name in names:
        JOBS[name](spark, tables).write.mode(mode).parquet(f"{out.rstrip('/')}/{name}")


def main(argv=None) -> None:
    p = argparse.ArgumentParser(description=__doc__)
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--master", default=None)
    p.add_argument("names", nargs="+", choices=sorted(JOBS))
    a = p.parse_args(argv)
    write(build_session(a.master), a.tables, a.out, a.names)


if __name__ == "__main__":
    main()
