"""All panels in one wide table."""

from builders import body, replies_df, reply
from panelkit import jobs


def test_every_panel_is_exported_with_its_own_measures_only(spark, tmp_path):
    keys = ["g1", "Area", "01", "001"]
    one = ["GEO_ID", "NAME", "state", "county", "A_1", "B_1"]
    rows = [
        reply(1, 2010, body(one, [*keys, "5", "6"])),
        reply(2, 2010, body([*one[:4], "C_1"], [*keys, "7"]), group="G2"),
        # A later year's new column is no measure of this panel, though another panel has it.
        reply(3, 2011, body([*one[:4], "B_1", "C_1"], [*keys, "8", "9"]), group="G2"),
    ]
    replies_df(spark, rows).drop("prefix").write.parquet(f"{tmp_path}/api_responses.parquet")
    wide = jobs.panel_wide_export(spark, str(tmp_path))
    assert wide.columns == ["prefix", "A_1", "B_1", "C_1", "GEO_ID", "NAME", "state", "county", "year"]
    found = {(r.prefix, r.year, r.A_1, r.B_1, r.C_1, r.GEO_ID) for r in wide.collect()}
    assert found == {
        ("ds_one_G1", 2010, 5.0, 6.0, None, "g1"),
        ("ds_one_G2", 2010, None, None, 7.0, "g1"),
        ("ds_one_G2", 2011, None, None, 9.0, "g1"),
    }
