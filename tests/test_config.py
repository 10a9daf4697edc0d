"""Tables stored for several reads, and their removal."""

from pathlib import Path

from crease.config import discard, reusable


def test_discard_deletes_only_what_was_stored(spark, tmp_path):
    given = str(tmp_path / "given")
    spark.range(3).write.parquet(given)
    source = spark.read.parquet(given)
    first, second = reusable(source), reusable(source)
    path = first.inputFiles()[0].removeprefix("file://")
    discard(first, source)
    discard(first)
    assert not Path(path).exists()
    assert second.count() == source.count() == 3
