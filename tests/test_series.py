"""Series without gaps, and what a publishing run logs, on small made-up replies."""

import logging

from builders import body, replies_df, reply
from panelkit import jobs
from panelkit.survey import Survey

HEADER = ["GEO_ID", "NAME", "A", "a", "state", "county"]


def year(rid, when, *rows):
    return reply(rid, when, body(HEADER, *([area, "n", *cells, "01", "1"] for area, *cells in rows)))


def test_a_publishing_run_logs_every_panel(spark, tmp_path, monkeypatch, caplog):
    rows = [year(1, 2010, ["g1", "1", "5"], ["g2", "2", "6"]), year(2, 2011, ["g1", "1", "x"])]
    monkeypatch.setattr(jobs, "_panel_survey", lambda *_: Survey(spark, "", replies_df(spark, rows), materialized=True))
    with caplog.at_level(logging.INFO, "panelkit"):
        (report,) = jobs.transform_and_publish(spark, "", str(tmp_path)).collect()
    assert (report.years, report.n_rows, report.n_columns) == ([2010, 2011], 3, 7)
    assert "ds_one_G1: 3 rows, 7 columns, 2 years" in caplog.text
