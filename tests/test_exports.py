"""Raw export parsers and registry downloads against plain-Python versions.

The Python versions below restate the parsing rules line by line; both are
run over the dirty tables (sf0.01 and the odd copy with repeated keys).
"""

from __future__ import annotations

import json
import os
import re

import pytest

from chainscope.plans import jobs
from chainscope.sources import export_text
from chainscope.sources import tables

NUM = re.compile(r"^ *[+-]?[0-9]+ *$")
LIMITS = {"bigint": (-(2**63), 2**63 - 1), "decimal(38,0)": (-(10**38) + 1, 10**38 - 1)}


def py_number(text, kind="bigint"):
    if text is None or not NUM.match(text):
        return None
    v = int(text.strip(" "))
    lo, hi = LIMITS[kind]
    return v if lo <= v <= hi else None


def py_bool(text):
    t = text.strip(" ").lower() if text is not None else None
    return {"true": True, "false": False}.get(t)


def strip_cr(line):
    return line[:-1] if line.endswith("\r") else line


def py_csv_fields(line):
    """Quote-aware split: a field starting with a quote runs to its close."""
    out, i, n = [], 0, len(line)
    while True:
        m = re.compile(r'"(?:[^"]|"")*"(?=,|$)').match(line, i)
        if m:
            out.append(m.group(0)[1:-1].replace('""', '"'))
            i = m.end()
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            out.append(line[i:j])
            i = j
        if i >= n:
            return out
        i += 1  # skip the comma
        if i == n:
            out.append("")
            return out


FOLDERS = ["sf0.01", "odd"]


def folder_path(name):
    from tests.conftest import data_root

    return os.path.join(data_root(), name)


def lines_of(spark, folder):
    return [tuple(r) for r in tables.export_lines(spark, folder).collect()]


def expected_rows(lines, kind):
    out = []
    for file, line_no, line in lines:
        if not file.startswith(f"landing/{kind.name}/"):
            continue
        text = strip_cr(line)
        f = py_csv_fields(text) if kind.quoted else text.split(",")
        if len(f) != kind.width or f[0] == kind.header:
            continue
        row = [file, line_no]
        for c, v in zip(kind.columns, f):
            t = kind.checked.get(c)
            if t == "boolean":
                row.append(py_bool(v))
            elif t:
                row.append(py_number(v, t))
            elif kind.name == "contracts" and c == "block_timestamp":
                row.append(v if v != "" else None)
            else:
                row.append(v)
        out.append(tuple(row))
    return sorted(out, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("which", ["transactions", "blocks", "contracts", "scams"])
@pytest.mark.parametrize("folder_name", FOLDERS)
def test_readers_match_python(spark, folder_name, which):
    folder = folder_path(folder_name)
    kind = export_text.KINDS[which]
    got = getattr(jobs, f"read_{which}_text")(spark, folder).orderBy("file", "line_no").collect()
    got = [tuple(int(v) if type(v).__name__ == "Decimal" else v for v in r) for r in got]
    assert got == expected_rows(lines_of(spark, folder), kind)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_quarantine_and_audit_match_python(spark, folder_name):
    folder = folder_path(folder_name)
    want = []
    for file, line_no, line in lines_of(spark, folder):
        kind_name = re.match(r"^landing/([^/]+)/", file).group(1)
        kind = export_text.KINDS[kind_name]
        text = strip_cr(line)
        f = py_csv_fields(text) if kind.quoted else text.split(",")
        if f[0] == kind.header:
            continue
        if text == "":
            want.append((file, line_no, kind_name, "blank", None, line))
            continue
        if len(f) != kind.width:
            want.append((file, line_no, kind_name, "wrong_width", None, line))
            continue
        for c, v in zip(kind.columns, f):
            t = kind.checked.get(c)
            bad = (t == "boolean" and py_bool(v) is None) or (
                t not in (None, "boolean") and py_number(v, t) is None
            )
            if bad:
                want.append((file, line_no, kind_name, "bad_value", c, line))
                break
    got = [tuple(r) for r in jobs.export_line_quarantine(spark, folder).collect()]
    assert sorted(got) == sorted(want)
    per_file = {}
    for file, _, line in lines_of(spark, folder):
        kind_name = re.match(r"^landing/([^/]+)/", file).group(1)
        kind = export_text.KINDS[kind_name]
        text = strip_cr(line)
        f = py_csv_fields(text) if kind.quoted else text.split(",")
        c = per_file.setdefault(file, {"kind": kind_name, "total": 0, "header": 0})
        c["total"] += 1
        c["header"] += f[0] == kind.header
    for file, _, kind_name, reason, _, _ in want:
        per_file[file][reason] = per_file[file].get(reason, 0) + 1
    audit = {r.file: r for r in jobs.export_line_audit(spark, folder).collect()}
    assert set(audit) == set(per_file)
    for file, c in per_file.items():
        a = audit[file]
        fails = [c.get(k, 0) for k in ("blank", "wrong_width", "bad_value")]
        assert (a.kind, a.total_lines, a.header_lines) == (c["kind"], c["total"], c["header"])
        assert [a.blank_lines, a.wrong_width_lines, a.bad_value_lines] == fails
        assert a.clean_lines == c["total"] - c["header"] - sum(fails)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_mixed_routing_matches_python(spark, folder_name):
    folder = folder_path(folder_name)
    widths = {5: "contracts", 7: "transactions", 8: "scams", 9: "blocks"}
    headers = {"block_number", "number", "address", "scam_id"}
    want = []
    for file, line_no, line in lines_of(spark, folder):
        f = strip_cr(line).split(",")
        if len(f) in widths and f[0] not in headers:
            want.append((file, line_no, widths[len(f)]))
    got = [tuple(r) for r in jobs.read_mixed_export(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def py_registry(spark, folder):
    usable, bad = [], []
    for sid, fetched, body in tables.registry_snapshots(spark, folder).collect():
        try:
            doc = json.loads(body)
        except ValueError:
            bad.append((sid, "invalid_json", len(body)))
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("result"), dict):
            bad.append((sid, "no_result", len(body)))
            continue
        for key, e in doc["result"].items():
            usable.append(
                (sid, key, e.get("name"), e.get("url"), e.get("coin"), e.get("category"),
                 e.get("subcategory"), tuple(e["addresses"]) if e.get("addresses") is not None else None,
                 e.get("status"))
            )
    return sorted(usable), sorted(bad)


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_registry_snapshots_match_python(spark, folder_name):
    folder = folder_path(folder_name)
    usable, bad = py_registry(spark, folder)
    got = jobs.read_registry_snapshots(spark, folder).drop("fetched_at").collect()
    got = sorted(
        tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in got
    )
    assert got == usable
    q = jobs.registry_snapshot_quarantine(spark, folder).select(
        "snapshot_id", "reason", "body_chars"
    ).collect()
    assert sorted(tuple(r) for r in q) == bad
