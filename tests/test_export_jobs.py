"""Export-line ingest, splits, naive Bayes, stored models and streams against SQL."""

from __future__ import annotations

import pytest
from tripwire.sources.export_lines import strict_examples


def test_strict_loader_fails_whatever_is_selected(spark):
    rows = [(1, "1,2,3,4,5,1"), (2, "1,2,x,4,5,1")]  # the second line is made up to be unparsable
    examples = strict_examples(spark.createDataFrame(rows, "line_id long, value string"))
    for run in (examples.count, examples.collect, examples.select("line_id").collect):
        with pytest.raises(Exception, match="unparsable export line 2"):
            run()
    assert examples.where("line_id = 1").schema.names == ["line_id", "features", "label"]
