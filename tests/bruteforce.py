"""Plain-Python versions of the parsing rules, used by the tests as brute-force oracles on
small inputs (row by row on the driver: fine for a few hundred test rows, never for jobs)."""

from __future__ import annotations

import csv
import io
import json

NULLS = ("N/A", "")


def report_records(content: str) -> list[list[str | None]]:
    text = content[1:] if content.startswith("\ufeff") else content
    parts = text.split("\n", 2)
    rest = parts[2] if len(parts) == 3 else ""
    out = []
    for rec in csv.reader(io.StringIO(rest, newline="")):
        if not rec:
            continue
        out.append([None if f in NULLS else f for f in rec])
    return out


def parse_report(file_id, path, content, n=52):
    recs = report_records(content)
    if not recs or "Location" not in recs[0]:
        return []
    header = recs[0]
    loc = header.index("Location")
    rows = []
    for pos, rec in enumerate(recs[1 : 1 + n]):
        location = rec[loc] if loc < len(rec) else None
        for i, name in enumerate(header):
            if name == "Location":
                continue
            rows.append((file_id, pos, location, name, rec[i] if i < len(rec) else None))
    return rows


def decode_response(status, body):
    """``(reason, rows)``: reason None for a valid response."""
    if status != 200:
        return "status", None
    if body is None or body.strip() == "":
        return "empty", None
    try:
        doc = json.loads(body)
    except ValueError:
        return "malformed", None
    if not isinstance(doc, list) or not all(isinstance(r, list) for r in doc):
        return "malformed", None
    if not all(c is None or isinstance(c, str) for r in doc for c in r):
        return "malformed", None
    if doc:
        header = doc[0]
        if len(set(header)) != len(header) or any(len(r) != len(header) for r in doc[1:]):
            return "shape", None
    return None, doc


def to_float(v):
    if v is None or v in NULLS:
        return None
    return float(v)


def latest_editions(files):
    """path -> (header, body records) of the current edition, from driver-side rows."""
    best = {}
    for f in files:
        recs = report_records(f.content)
        if not recs or "Location" not in recs[0]:
            continue
        key = (f.downloaded_at, f.file_id)
        if f.path not in best or key > best[f.path][0]:
            best[f.path] = (key, recs[0], recs[1:53])
    return {p: (h, b) for p, (_, h, b) in best.items()}


def bind(header, rec, name):
    if name not in header:
        return None
    i = header.index(name)
    return rec[i] if i < len(rec) else None


def coverage_rows(editions, scope="row"):
    out = []
    for year in range(2008, 2020):
        path = f"reports/coverage_by_state_{year}.csv"
        if path not in editions:
            continue
        header, body = editions[path]
        for rec in body:
            loc = bind(header, rec, "Location")
            mil = bind(header, rec, "Military")
            if mil == "<.01":
                if scope == "row":
                    continue
                mil = "0"
            parts = [to_float(bind(header, rec, c)) for c in ("Non-Group", "Medicare")] + [to_float(mil)]
            other = None if any(p is None for p in parts) else parts[0] + parts[1] + parts[2]
            out.append(
                {
                    "Location": loc,
                    "Employer": to_float(bind(header, rec, "Employer")),
                    "Medicaid": to_float(bind(header, rec, "Medicaid")),
                    "Uninsured": to_float(bind(header, rec, "Uninsured")),
                    "year": year,
                    "Other": other,
                }
            )
    return out


def expansion_rows(editions):
    header, body = editions["reports/medicaid_expansion_enrollment.csv"]
    assert len(header) == 6
    out = []
    for rec in body:
        cells = [rec[i] if i < len(rec) else None for i in range(6)]
        row = [cells[0] if cells[0] is not None else "0", cells[1] if cells[1] is not None else "0"]
        row += [to_float(c) if c is not None else 0.0 for c in cells[2:]]
        out.append(row)
    return out
