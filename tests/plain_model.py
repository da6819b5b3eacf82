"""A plain-Python model of the landing, decoding and panel rules, used as a brute-force check.

It reads the whole (small) table into memory and follows the rules one reply and one cell at a
time, sharing no code with the library.
"""

import json
import re
from collections import defaultdict

import pandas as pd

KEYS = ("GEO_ID", "NAME", "state", "county")
NUMBER = re.compile(r"[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*")


def is_number(raw):
    return raw is not None and NUMBER.fullmatch(raw) is not None


def _usable(status, body):
    if status != 200 or body is None:
        return None
    try:
        doc = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(doc, list) or len(doc) < 2 or not all(isinstance(e, list) for e in doc):
        return None
    if not all(isinstance(h, str) for h in doc[0]):
        return None
    return doc


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def load(folder):
    df = pd.read_parquet(f"{folder}/api_responses.parquet").drop_duplicates("response_id")
    df["prefix"] = df["dataset"].str.replace("/", "_") + "_" + df["group_code"]
    return df


def accepted_docs(df):
    best = {}
    for r in df.itertuples():
        doc = _usable(r.http_status if pd.notna(r.http_status) else None, r.body)
        if doc is None:
            continue
        key = (r.dataset, r.group_code, r.year, r.geo_in, r.geo_for)
        rank = (r.requested_at, r.response_id)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r, doc)
    return [(r, doc) for _, r, doc in best.values()]


def decode(df):
    """(prefix, year, response_id, row_no, col_no, variable, raw) tuples."""
    out = []
    for r, doc in accepted_docs(df):
        header = doc[0]
        first, last = {}, {}
        for i, name in enumerate(header):
            first.setdefault(name, i)
            last[name] = i
        for row_no, row in enumerate(doc[1:], start=1):
            for name, i in first.items():
                j = last[name]
                out.append((r.prefix, int(r.year), int(r.response_id), row_no, i + 1, name,
                            _text(row[j]) if j < len(row) else None))
    return out


def panels(df):
    """Long panel tuples (prefix, year, response_id, row_no, variable, value)."""
    cells = decode(df)
    by_row = defaultdict(dict)
    snap_rows = defaultdict(set)
    for prefix, year, rid, row_no, col_no, name, raw in cells:
        by_row[(prefix, year, rid, row_no)][name] = raw
        snap_rows[(prefix, year)].add((rid, row_no))
    present = defaultdict(set)
    ref = {}
    for r, doc in accepted_docs(df):
        key = (r.prefix, int(r.year))
        present[key].update(doc[0])
        if key not in ref or (r.geo_in, r.geo_for) < ref[key][0]:
            ref[key] = ((r.geo_in, r.geo_for), doc[0])
    stats = defaultdict(lambda: [0, 0])
    for prefix, year, rid, row_no, col_no, name, raw in cells:
        if raw is not None:
            stats[(prefix, year, name)][0] += 1
            stats[(prefix, year, name)][1] += is_number(raw)
    prefixes = defaultdict(list)
    for prefix, year in present:
        prefixes[prefix].append(year)
    out = []
    for prefix, years in prefixes.items():
        anchor = min(years)
        if not set(KEYS) <= present[(prefix, anchor)]:
            continue
        header = ref[(prefix, anchor)][1]
        order = {n: header.index(n) for n in header}
        measures = [v for v in present[(prefix, anchor)] if v not in KEYS
                    and stats[(prefix, anchor, v)][0] > 0 and stats[(prefix, anchor, v)][0] == stats[(prefix, anchor, v)][1]]
        measures.sort(key=lambda v: (order.get(v, 10**9), v))
        for year in sorted(years):
            if year != anchor and not (set(measures) | set(KEYS)) <= present[(prefix, year)]:
                continue
            for rid, row_no in snap_rows[(prefix, year)]:
                row = by_row[(prefix, year, rid, row_no)]
                if all(row.get(v) is None for v in row if v not in KEYS):
                    continue
                for v in measures:
                    raw = row.get(v)
                    out.append((prefix, year, rid, row_no, v, float(raw) if is_number(raw) else None))
    return out


def correlations(df, prefix_a, prefix_b):
    """(year, var_a, var_b, n, corr) by direct pairing, keys repeated within a panel ignored."""
    import math

    rows = defaultdict(lambda: defaultdict(list))
    for prefix, year, rid, row_no, v, value in panels(df):
        rows[(prefix, year)][(rid, row_no)].append((v, value))
    cells = decode(df)
    geo = {(p, y, rid, rn): raw for p, y, rid, rn, c, name, raw in cells if name == "GEO_ID"}
    by_key = {}
    for (prefix, year), rs in rows.items():
        counts = defaultdict(int)
        for (rid, rn) in rs:
            counts[geo.get((prefix, year, rid, rn))] += 1
        for (rid, rn), vals in rs.items():
            g = geo.get((prefix, year, rid, rn))
            if g is not None and counts[g] == 1:
                by_key[(prefix, year, g)] = dict(vals)
    out = []
    years = {y for (p, y, g) in by_key}
    for year in years:
        areas = {g for (p, y, g) in by_key if y == year and p == prefix_a} & {g for (p, y, g) in by_key if y == year and p == prefix_b}
        if not areas:
            continue
        sample = next(iter(areas))
        for va in by_key[(prefix_a, year, sample)]:
            for vb in by_key[(prefix_b, year, sample)]:
                pairs = [(by_key[(prefix_a, year, g)][va], by_key[(prefix_b, year, g)][vb]) for g in areas]
                pairs = [(x, y) for x, y in pairs if x is not None and y is not None]
                n = len(pairs)
                if n == 0:
                    continue
                corr = None
                if n >= 2:
                    mx = sum(x for x, _ in pairs) / n
                    my = sum(y for _, y in pairs) / n
                    sxx = sum((x - mx) ** 2 for x, _ in pairs)
                    syy = sum((y - my) ** 2 for _, y in pairs)
                    sxy = sum((x - mx) * (y - my) for x, y in pairs)
                    if len({x for x, _ in pairs}) > 1 and len({y for _, y in pairs}) > 1:
                        corr = sxy / math.sqrt(sxx * syy)
                out.append((year, va, vb, n, corr))
    return out


def types(df):
    """(prefix, year, variable, inferred_type, n_cells, n_non_null, n_number)."""
    stats = defaultdict(lambda: [0, 0, 0])
    for prefix, year, rid, row_no, col_no, name, raw in decode(df):
        s = stats[(prefix, year, name)]
        s[0] += 1
        s[1] += raw is not None
        s[2] += is_number(raw)
    out = []
    for (prefix, year, name), (n, nn, num) in stats.items():
        kind = "double" if name not in KEYS and nn > 0 and num == nn else "string"
        out.append((prefix, year, name, kind, n, nn, num))
    return out


def non_empty_rows(df):
    """(prefix, year, response_id, row_no, n_values) of rows with a non-null measure cell."""
    rows = defaultdict(int)
    seen = set()
    for prefix, year, rid, row_no, col_no, name, raw in decode(df):
        seen.add((prefix, year, rid, row_no))
        if name not in KEYS and raw is not None:
            rows[(prefix, year, rid, row_no)] += 1
    return [(*k, rows[k]) for k in seen if rows[k] > 0]


def redundant(df, min_common=10):
    """{(u, v): n_common} over measures (prefix, variable) with u < v, by direct comparison."""
    rows = defaultdict(dict)
    for prefix, year, rid, row_no, v, value in panels(df):
        rows[(prefix, year, rid, row_no)][v] = value
    geo = {(p, y, rid, rn): raw for p, y, rid, rn, c, name, raw in decode(df) if name == "GEO_ID"}
    counts = defaultdict(int)
    for (prefix, year, rid, rn) in rows:
        counts[(prefix, year, geo.get((prefix, year, rid, rn)))] += 1
    values = defaultdict(dict)
    for (prefix, year, rid, rn), vals in rows.items():
        g = geo.get((prefix, year, rid, rn))
        if g is None or counts[(prefix, year, g)] != 1:
            continue
        for v, x in vals.items():
            if x is not None:
                values[(prefix, v)][(g, year)] = x
    measures = sorted({(p, v) for (p, y, r, n), vals in rows.items() for v in vals})
    out = {}
    for i, u in enumerate(measures):
        for w in measures[i + 1:]:
            common = values[u].keys() & values[w].keys()
            if len(common) >= min_common and all(values[u][k] == values[w][k] for k in common):
                out[(u, w)] = len(common)
    return out
