"""The command line writes a question's answer where asked."""

from __future__ import annotations

import os
import uuid

from crease.__main__ import main
from crease.plans import jobs


def test_query_to_parquet(spark, scratch, small_dir):
    out = os.path.join(scratch, f"cli-{uuid.uuid4().hex[:8]}")
    main(["query", "team_all_time", "--data", small_dir, "--out", out])
    got = spark.read.parquet(out)
    expected = jobs.team_all_time(spark, small_dir)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
