"""Numbers of many cells at once: the grammar of ``functions.numbers`` on Arrow arrays of texts.

Profiles and panels look at every cell of every reply. They hand whole batches of cells to these functions, which
take a fraction of the time that an expression per cell would.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.numbers import NUMBER_PATTERN

CELL_COUNTS = "prefix string, year int, layout long, n_rows long, filled array<long>, numbers array<long>"

FILLED_COUNTS = "year int, n_rows long, filled array<long>"


def numbers(texts: pa.Array) -> pa.Array:
    """The nearest double to each text that is a number, else null."""
    found = pc.if_else(pc.match_substring_regex(texts, pattern=NUMBER_PATTERN), texts, pa.scalar(None, texts.type))
    try:
        return pc.cast(pc.ascii_ltrim(pc.ascii_trim(found, characters=" \t"), characters="+"), pa.float64())
    except pa.ArrowInvalid:  # beyond the range of doubles
        return pa.array([None if text is None else float(text) for text in found.to_pylist()], pa.float64())


def _numbers_at(cells: pa.Array, positions: pa.Array) -> pa.Array:
    starts, bounds = cells.offsets.to_numpy(), positions.offsets.to_numpy()
    wanted = positions.values.slice(bounds[0], bounds[-1] - bounds[0]).fill_null(-1).to_numpy().astype(np.int64)
    per_row = np.diff(bounds)
    held = (wanted >= 0) & (wanted < np.repeat(np.diff(starts), per_row))
    texts = cells.values.take(pa.array(np.repeat(starts[:-1], per_row) + wanted, mask=~held))
    return pa.ListArray.from_arrays(pa.array(bounds - bounds[0], pa.int32()), numbers(texts), mask=positions.is_null())


def numbers_at(cells: Column, positions: Column) -> Column:
    """The cells at ``positions`` (from 0) of a row as numbers; null where the row has no cell or no number."""
    return F.arrow_udf(_numbers_at, "array<double>")(cells, positions)


def count_cells(batches):
    """Per snapshot and header, in the form of ``CELL_COUNTS``: data rows, and for every position the cells that are
    not null and those that are numbers. For ``mapInArrow`` on ``prefix``, ``year``, ``layout`` and ``data``."""
    found: dict[tuple, list] = {}
    for batch in batches:
        prefix, year, layout, data = batch.columns
        keys = list(zip(prefix.to_pylist(), year.to_pylist(), layout.to_pylist(), strict=True))
        codes = {key: code for code, key in enumerate(dict.fromkeys(keys))}
        replies, rows = data.offsets.to_numpy(), data.values
        rows = rows.slice(replies[0], replies[-1] - replies[0])
        starts = rows.offsets.to_numpy()
        of_row = np.repeat([codes[key] for key in keys], np.diff(replies)).astype(np.int64)
        widths = np.diff(starts)
        width = int(widths.max(initial=0))
        texts = rows.values.slice(starts[0], starts[-1] - starts[0])
        # Every cell's place in a table of one line per key.
        place = np.arange(len(texts)) + np.repeat(of_row * width - (starts[:-1] - starts[0]), widths)
        is_number = pc.match_substring_regex(texts, pattern=NUMBER_PATTERN).fill_null(False)
        n_rows = np.bincount(of_row, minlength=len(codes))
        filled, number = (
            np.bincount(place[kept.to_numpy(zero_copy_only=False)], minlength=len(codes) * width).reshape(len(codes), width)
            for kept in (texts.is_valid(), is_number)
        )
        for key, code in codes.items():
            own = [np.array([n_rows[code]]), filled[code], number[code]]
            found[key] = [_added(*pair) for pair in zip(found[key], own, strict=True)] if key in found else own
    if found:
        columns = [*zip(*found, strict=True), *([counts.tolist() for counts in column] for column in zip(*found.values(), strict=True))]
        columns[3] = [n for n, in columns[3]]
        types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["prefix", "year", "layout", "n_rows", "filled", "numbers"])


def count_filled(batches):
    """Per year, in the form of ``FILLED_COUNTS``: rows, and for every column but the last, which is the year, the
    values that are not null. For ``mapInArrow``."""
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        years = batch.columns[-1].to_numpy(zero_copy_only=False)
        # Stored years are read one after another, so a batch holds few stretches of equal years.
        bounds = [0, *(np.flatnonzero(np.diff(years)) + 1).tolist(), len(years)]
        for start, end in zip(bounds, bounds[1:]):
            if start < end:
                part = batch.slice(start, end - start)
                own = np.array([end - start, *(end - start - c.null_count for c in part.columns[:-1])], np.int64)
                year = int(years[start])
                found[year] = found[year] + own if year in found else own
    if found:
        columns = [pa.array(list(found), pa.int32()), pa.array([int(c[0]) for c in found.values()], pa.int64()), pa.array([c[1:].tolist() for c in found.values()], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["year", "n_rows", "filled"])


def _added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = np.zeros(max(len(a), len(b)), np.int64)
    total[: len(a)] += a
    total[: len(b)] += b
    return total


cloudpickle.register_pickle_by_value(sys.modules[__name__])
