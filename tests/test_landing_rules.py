"""Rules of parsing, landing and grouping on small made-up replies."""

from pyspark.sql import functions as F

from panelkit.functions.payload import failure_reason, parse_cells, parse_payload


def test_text_after_the_document_is_not_json(spark):
    good = '[["A"],["1"]]'
    bodies = [good, f" {good}\n", f"{good} trailing", f"{good}]", good + good, '{"a": 1}', "[]", "null", None, '{"a": 1, "a": 2}', '"[1]"', '[{"a": 1, "a": 2}]', ""]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    reason = failure_reason(F.lit(200), F.col("body"), parse_payload(F.col("body")))
    found = [r[0] for r in df.orderBy("i").select(reason).collect()]
    assert found == [None, None, "not_json", "not_json", "not_json", "not_array", "header_only", "not_array", "null_body",
                     "not_array", "not_array", "header_only", "not_json"]


def test_cells_keep_numbers_as_written(spark):
    text = '[["A, 1.0", "B"], [1.50, "2.50"], [ -0 ,"x\\",7.0,"], [1E2, {"k": 1}], [[1, 2], 12345678901234567890.10], [null, true]]'
    found = spark.createDataFrame([(text,)], "body string").select(parse_cells(F.col("body"))).first()[0]
    assert found == [["A, 1.0", "B"], ["1.50", "2.50"], ["-0", 'x",7.0,'], ["1E2", '{"k":1}'], ["[1,2]", "12345678901234567890.10"], [None, "true"]]
