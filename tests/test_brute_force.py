"""The decoder and the panel builder agree with a plain-Python model on the odd tables
(nulls, repeated rows, repeated keys) and on the smallest scale factor."""

import pytest

import plain_model as model
from panelkit import jobs


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_decode_matches_model(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    got = sorted(tuple(r) for r in jobs.decode_payloads(spark, path).collect())
    want = sorted(model.decode(model.load(path)))
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_panels_match_model(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    long = jobs.build_panels(spark, path).select("prefix", "year", "response_id", "row_no", "variable", "value")
    got = sorted(tuple(r) for r in long.collect())
    want = sorted(model.panels(model.load(path)))
    assert len(got) == len(want)
    assert got == want


def test_correlation_matches_model(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    got = {(r.year, r.var_a, r.var_b): (r.n, r.corr) for r in
           jobs.cross_group_correlation(spark, path, "pnl5_profile_HP02", "pnl5_profile_HP03").collect()}
    want = {(y, a, b): (n, c) for y, a, b, n, c in
            model.correlations(model.load(path), "pnl5_profile_HP02", "pnl5_profile_HP03")}
    assert set(got) == set(want)
    for k, (n, c) in want.items():
        assert got[k][0] == n, k
        if c is None:
            assert got[k][1] is None, k
        else:
            assert got[k][1] is not None and abs(got[k][1] - c) < 1e-6, (k, got[k][1], c)


@pytest.mark.parametrize("folder", ["odd"])
def test_types_match_model(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    got = sorted(tuple(r) for r in jobs.infer_types(spark, path).collect())
    assert got == sorted(model.types(model.load(path)))


@pytest.mark.parametrize("folder", ["odd"])
def test_empty_rows_match_model(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    got = sorted(tuple(r) for r in jobs.drop_empty_rows(spark, path)
                 .select("prefix", "year", "response_id", "row_no", "n_values").collect())
    assert got == sorted(model.non_empty_rows(model.load(path)))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_redundancy_matches_model(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    want = model.redundant(model.load(path))
    got = jobs.drop_redundant_columns(spark, path).collect()
    earliest = {}
    for (u, w), n in sorted(want.items()):
        earliest.setdefault(w, (u, n))
    assert {(r.prefix, r.variable): ((r.kept_prefix, r.kept_variable), r.n_common) for r in got} == earliest
    classes = jobs.redundant_variable_classes(spark, path).collect()
    members = {m for pair in want for m in pair}
    assert {(r.prefix, r.variable) for r in classes} == members
