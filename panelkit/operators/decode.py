"""Decode accepted header-first JSON replies into a row table and a narrow cell table.

Decoding runs where the bodies are, one reply per input row, with no shuffle. Per reply the
header becomes a list of *entries* ``(variable, col_no, pos)``: a name repeated in the header keeps
the 1-based ``col_no`` of its first position and reads its cell from its last position ``pos``.
A row shorter than the header reads null; cells beyond the header are ignored.

Row-level facts (the four key cells, how many measure cells are non-null) are computed from the
row's array before anything is exploded, so row filters never need to regroup cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit import KEYS
from panelkit.functions.payload import once, parse_cells

def _key_array() -> Column:
    return F.array(*[F.lit(k) for k in KEYS])


def _entries(header: Column) -> Column:
    """Distinct header names with the col_no of their first and the position of their last occurrence.

    Headers without repeats (the usual case) take a linear path; only a header with a repeated
    name pays the quadratic search.
    """
    plain = F.transform(
        header, lambda h, i: F.struct(h.alias("variable"), (i + 1).alias("col_no"), i.alias("pos"))
    )

    def last_pos(h: Column) -> Column:
        return F.size(header) - F.array_position(F.reverse(header), h).cast("int")

    repeated = F.filter(
        F.transform(
            header,
            lambda h, i: F.struct(
                h.alias("variable"),
                F.array_position(header, h).cast("int").alias("col_no"),
                last_pos(h).alias("pos"),
            ),
        ),
        lambda e, i: e["col_no"] == i + 1,
    )
    return F.when(F.size(F.array_distinct(header)) == F.size(header), plain).otherwise(repeated)


def _key_pos(header: Column, key: str) -> Column:
    """0-based last position of ``key`` in the header, null when absent."""
    return F.when(
        F.array_contains(header, key), F.size(header) - F.array_position(F.reverse(header), F.lit(key)).cast("int")
    )


def parsed_replies(bodies: DataFrame) -> DataFrame:
    """One row per accepted reply: metadata, ``header``, its hash ``layout`` and the data rows."""
    parts = once(parse_cells(F.col("body")), lambda doc: F.struct(
        doc[0].alias("header"), F.slice(doc, 2, F.greatest(F.size(doc) - 1, F.lit(0))).alias("data")))
    out = bodies.withColumn("_parts", parts).select("*", "_parts.*").drop("_parts", "body")
    return out.withColumn("layout", F.xxhash64("header"))


def _with_entries(headers: DataFrame) -> DataFrame:
    """Add what follows from the ``header``: its ``entries`` and the positions of the keys."""
    positions = {f"_pos_{k}": _key_pos(F.col("header"), k) for k in KEYS}
    return headers.withColumns({"entries": _entries(F.col("header")), **positions})


def headers(parsed: DataFrame) -> DataFrame:
    """Every distinct header of ``parsed_replies`` with its entries and the positions of the keys. Replies share few."""
    return _with_entries(parsed.groupBy("layout").agg(F.first("header").alias("header")))


def decoded_replies(bodies: DataFrame) -> DataFrame:
    """One row per accepted reply: metadata, header ``entries``, hash ``layout`` of the header, key positions and
    data rows."""
    return _with_entries(parsed_replies(bodies))


def data_rows(replies: DataFrame) -> DataFrame:
    """One row per data row ``(response_id, row_no)`` with its key cells and measure counts.

    ``n_values`` counts non-null measure cells (text and blanks count), ``n_measures`` the
    distinct measure names of the reply's header, and ``filled`` tells whether any measure cell is non-null.
    The row's cells stay in ``cells`` (an array aligned with the header) for later explosion.
    """

    def filled(cells: Column) -> Column:
        # Found per reply, up to the first value, so that rows need not carry the header along.
        return F.exists("entries", lambda e: F.get(cells, e["pos"]).isNotNull() & ~F.array_contains(_key_array(), e["variable"]))

    data = F.transform("data", lambda cells: F.struct(cells.alias("cells"), filled(cells).alias("filled")))
    rows = replies.select("*", F.posexplode(data).alias("_i", "_row")).drop("data").select("*", "_row.*").drop("_row")
    rows = rows.withColumn(
        "measure_entries", F.filter("entries", lambda e: ~F.array_contains(_key_array(), e["variable"]))
    )
    rows = rows.withColumn("row_no", (F.col("_i") + 1).cast("int")).drop("_i")
    for k in KEYS:
        rows = rows.withColumn(k, F.get(F.col("cells"), F.col(f"_pos_{k}")))
    return (
        rows.withColumn(
            "n_values",
            F.size(F.filter("measure_entries", lambda e: F.get(F.col("cells"), e["pos"]).isNotNull())),
        )
        .withColumn("n_measures", F.size("measure_entries"))
        .drop("measure_entries", *[f"_pos_{k}" for k in KEYS])
    )


def cells(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Explode data rows into one row per (response_id, row_no, variable) with its ``raw`` text.

    ``keep`` names extra row columns to carry onto every cell (for example the key cells).
    """
    carry = ["prefix", "year", "response_id", "row_no", *(keep or [])]
    cell = F.transform(
        "entries",
        lambda e: F.struct(
            e["variable"].alias("variable"), e["col_no"].alias("col_no"), F.get(F.col("cells"), e["pos"]).alias("raw")
        ),
    )
    return rows.select(*carry, F.inline(cell))


def is_key(variable: Column) -> Column:
    return variable.isin(*KEYS)
