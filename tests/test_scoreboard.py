"""Scores from a stream whose deliveries come late, out of order and more than once, with a restart in between."""

from __future__ import annotations

from pathlib import Path

from crease.operators import sql
from crease.sources.tables import read_table
from crease.streaming import batting, scoreboard
from tests.compare import assert_same


def test_late_and_repeated_deliveries(spark, small_dir, tmp_path):
    balls = read_table(spark, small_dir, "ball_rows")
    source, root = f"{tmp_path}/balls", f"file://{tmp_path}/scores"
    drops = [balls.where("innings != 1"), balls.where("overs % 2 = 0"), balls]
    for number, drop in enumerate(drops):
        drop.write.parquet(f"{source}/d{number}")
        stream = batting.delivery_stream(spark, source, recursive=True)
        scoreboard.run_scoreboard(stream, root, f"{root}/checkpoint").awaitTermination()
    assert_same(scoreboard.read_scores(spark, root), small_dir, sql.INNINGS_SCORES_SQL)


def test_every_block_is_one_file(spark, mid_dir, tmp_path):
    scoreboard.update_scores(read_table(spark, mid_dir, "ball_rows"), f"file://{tmp_path}")
    for table in ("deliveries", "scores"):
        blocks = list(Path(tmp_path, table).glob("block=*"))
        assert len(blocks) > 5 and all(len(list(b.glob("*.parquet"))) == 1 for b in blocks)
