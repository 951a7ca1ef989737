"""Report files that hold one JSON array."""

import pytest

from emberwise.sources.reports import ingest_reports


def reports(spark, *lines):
    rows = [("f", i, line) for i, line in enumerate(lines, start=1)]
    return [r.report_json for r in ingest_reports(spark.createDataFrame(rows, "file_name string, line_no int, line string"))[0].orderBy("item_no").collect()]


def test_an_array_over_several_lines_gives_its_items_in_order(spark):
    assert reports(spark, "", ' [{"a":1},', '{"a":[2]}', "] ") == ['{"a":1}', '{"a":[2]}']


@pytest.mark.parametrize("after", ['[{"a":2}]', ', [{"a":2}]', ']', '} [3]', ', "x": [3]'])
def test_text_after_the_array_fails_the_job(spark, after):
    """The text after the array is deliberately corrupted."""
    with pytest.raises(Exception, match="malformed JSON array file f"):
        reports(spark, '[{"a":1}]', after)
