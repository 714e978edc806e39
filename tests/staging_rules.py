"""Plain-Python statement of the staged-CSV rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict


def split_fields(line: str) -> list[str]:
    """Commas outside double quotes split; enclosing quotes go; doubled quotes read as one."""
    fields, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out if line != "" else []


def normalize(text: str | None) -> str:
    """Runs of non-[A-Za-z0-9] become one '_'; edge '_' go; lower case; empty -> unnamed_field; digit -> n_."""
    pieces = re.findall(r"[A-Za-z0-9]+", text or "")
    name = "_".join(pieces).lower()
    if not name:
        return "unnamed_field"
    return "n_" + name if name[0] in "0123456789" else name


def dedupe(names: list[str]) -> list[str]:
    taken: list[str] = []
    for n in names:
        if n not in taken:
            taken.append(n)
            continue
        k = 1
        while f"{n}_{k}" in taken:
            k += 1
        taken.append(f"{n}_{k}")
    return taken


def is_int(v: str) -> bool:
    return re.fullmatch(r"[+-]?[0-9]+", v) is not None and -(2**63) <= int(v) < 2**63


def is_dec(v: str) -> bool:
    return re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) is not None


def is_date(v: str) -> bool:
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v) is None:
        return False
    try:
        dt.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def files(rows) -> dict[str, dict[int, str]]:
    out: dict[str, dict[int, str]] = defaultdict(dict)
    for file_name, line_no, line in rows:
        out[file_name][line_no] = line
    return out


def base(file_name: str) -> str:
    return file_name.rsplit("/", 1)[-1]


def columns(rows) -> list[tuple]:
    out = []
    for f, lines in files(rows).items():
        if not base(f).endswith(".csv") or 1 not in lines:
            continue
        raw = split_fields(lines[1])
        for i, (r, n) in enumerate(zip(raw, dedupe([normalize(x) for x in raw])), start=1):
            out.append((f, i, r, n))
    return out


def inferred(rows) -> list[tuple]:
    out = []
    by_file = files(rows)
    for f, pos, _, name in columns(rows):
        values = []
        for line_no, line in by_file[f].items():
            if line_no > 1:
                fields = split_fields(line)
                if pos <= len(fields) and fields[pos - 1] != "":
                    values.append(fields[pos - 1])
        if not values:
            kind = "STRING"
        elif all(is_int(v) for v in values):
            kind = "INTEGER"
        elif all(is_dec(v) for v in values):
            kind = "FLOAT64"
        elif all(v.lower() in ("true", "false") for v in values):
            kind = "BOOLEAN"
        else:
            kind = "STRING"
        out.append((f, pos, name, kind))
    return out


ORDER_RULES = {"row_id": is_int, "quantity": is_int, "sales": is_dec, "discount": is_dec, "profit": is_dec,
               "order_date": is_date, "ship_date": is_date}


def bad_order_lines(rows) -> list[tuple]:
    out = []
    by_file = files(rows)
    for f, lines in by_file.items():
        if base(f) != "orders.csv" or 1 not in lines:
            continue
        names = dedupe([normalize(x) for x in split_fields(lines[1])])
        for line_no, line in lines.items():
            if line_no == 1:
                continue
            fields = split_fields(line)
            for pos, name in enumerate(names):
                rule = ORDER_RULES.get(name)
                v = fields[pos] if pos < len(fields) else ""
                if rule and v != "" and not rule(v):
                    out.append((f, line_no, name, v))
                    break
    return out
