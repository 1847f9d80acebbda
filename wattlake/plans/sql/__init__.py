"""DuckDB SQL stating what each query returns, over the raw tables as views.

Each ``<query>.sql`` file here is an independent statement of one job's result,
written against the raw report tables registered as views under their names.
The tests run it in DuckDB and compare it with the Spark job on small tables.

A file may start with ``-- uses: a, b``: it then reads the results of the
queries ``a`` and ``b`` by name, and :func:`reference_sql` prepends them (and
what they use in turn) as common table expressions.
"""

import re
from importlib import resources

_USES = re.compile(r"^--\s*uses:\s*(.*)$", re.M)


def reference_sql_names() -> list:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def _uses(text: str) -> list:
    m = _USES.search(text)
    return [u.strip() for u in m.group(1).split(",") if u.strip()] if m else []


def _ordered_deps(name: str, seen: list) -> list:
    for dep in _uses(_text(name)):
        if dep not in seen:
            _ordered_deps(dep, seen)
            seen.append(dep)
    return seen


def reference_sql(name: str) -> str:
    """The self-contained reference SQL of query ``name``."""
    body = _text(name)
    deps = _ordered_deps(name, [])
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d).strip().rstrip(';')}\n)" for d in deps)
    main = "\n".join(line for line in body.splitlines() if not line.startswith("--")).strip().rstrip(";")
    head = main.split(None, 2)
    if len(head) == 3 and head[0].upper() == "WITH" and head[1].upper() == "RECURSIVE":
        return f"WITH RECURSIVE {ctes},\n{head[2]}\n"
    if main[:4].upper() == "WITH":
        return f"WITH {ctes},\n{main[4:].lstrip()}\n"
    return f"WITH {ctes}\n{main}\n"
