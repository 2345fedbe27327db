"""Helpers that write line tables out as files, and a plain-Python parser to check against."""

from __future__ import annotations

import math
import os
import re

import pyarrow.parquet as pq

INT_RE = re.compile(r"[+-]?[0-9]+")
DBL_RE = re.compile(r"NaN|[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def write_line_files(lines_parquet: str, root: str) -> dict:
    """Write each file_path's lines (in line_no order, newline-terminated) under ``root``."""
    table = pq.read_table(lines_parquet).to_pandas()
    files = {}
    for path, group in table.sort_values(["file_path", "line_no"]).groupby("file_path"):
        dest = root + path
        os.makedirs(os.path.dirname(dest), exist_ok=True)
        text = "".join(line + "\n" for line in group["line"])
        with open(dest, "wb") as out:
            out.write(text.encode("utf-8"))
        files[path] = list(group["line"])
    return files


def parse_line(line: str):
    """Reason and typed fields of one data line (None for an ignored empty line)."""
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return None
    f = text.split("\t")
    if len(f) != 8:
        return "malformed", None
    vals = [f[0] or None]
    for i, v in enumerate(f[1:], start=1):
        if v == "":
            vals.append(None)
            continue
        if i in (1, 2):
            if not INT_RE.fullmatch(v):
                return "malformed", None
            n = int(v)
            lim = 2**63 if i == 1 else 2**31
            if not -lim <= n < lim:
                return "malformed", None
            vals.append(n)
        else:
            if not DBL_RE.fullmatch(v):
                return "malformed", None
            vals.append(float(v))
    if vals[0] is None or vals[1] is None or vals[2] is None:
        return "missing_key", tuple(vals)
    return None, tuple(vals)


def brute_force(files: dict):
    """Per data line: (file_path, line_no, reason, values)."""
    out = []
    for path, lines in files.items():
        for i, line in enumerate(lines, start=1):
            if i == 1:
                continue
            parsed = parse_line(line)
            if parsed is None:
                continue
            out.append((path, i, parsed[0], parsed[1]))
    return out


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b
