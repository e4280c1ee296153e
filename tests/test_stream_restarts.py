"""Streams split into many small batches and stopped half way still give the batch result."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from canvass.operators import rates
from canvass.plans import game, preparation
from canvass.session import write_stage
from canvass.sources.tables import read_table, table_path
from canvass.streaming import events, respondents, scores
from tests.conftest import data_dir, rows_of_spark


def split_table(source: str, parts: int) -> list:
    """Cut a Parquet file into ``parts`` files in file order; returns their paths."""
    table = pq.read_table(source)
    folder = tempfile.mkdtemp(prefix="canvass-parts-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def staged(paths: list, upto: int) -> str:
    """A folder holding hard links to the first ``upto`` parts."""
    folder = tempfile.mkdtemp(prefix="canvass-stream-in-")
    for p in paths[:upto]:
        os.link(p, os.path.join(folder, os.path.basename(p)))
    return folder


def grow(folder: str, paths: list, upto: int) -> None:
    for p in paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def run_twice(run, paths):
    """Run a stream over the first half, stop, add the rest, resume from the checkpoint."""
    out = tempfile.mkdtemp(prefix="canvass-stream-out-")
    source = staged(paths, len(paths) // 2)
    run(source, f"{out}/sink", f"{out}/checkpoint", 1)
    grow(source, paths, len(paths))
    return run(source, f"{out}/sink", f"{out}/checkpoint", 2)


@pytest.fixture(scope="module")
def event_parts(sf001):
    return split_table(table_path(sf001, "game_events"), 6)


@pytest.fixture(scope="module")
def response_parts(sf001):
    return split_table(table_path(sf001, "survey_responses"), 5)


def test_ingest_resumes_without_loss_or_repeats(spark, sf001, event_parts):
    got = run_twice(lambda src, sink, cp, n: events.ingest(spark, src, sink, cp, n), event_parts)
    want = read_table(spark, sf001, "game_events").dropDuplicates(["event_id"])
    assert got.count() == want.count()
    assert rows_of_spark(got) == rows_of_spark(want)


def test_ingest_keeps_late_rows(spark):
    """Rows out of the order of receipt, in several batches with a restart."""
    odd = data_dir("odd")
    got = run_twice(lambda src, sink, cp, n: events.ingest(spark, src, sink, cp, n), split_table(table_path(odd, "game_events"), 6))
    assert got.count() == read_table(spark, odd, "game_events").select("event_id").distinct().count()
    assert got.select("event_id").distinct().count() == got.count()


@pytest.mark.parametrize("mode", ["higher_lower", "guess"])
def test_live_scores_equal_batch_summaries(spark, sf001, event_parts, mode):
    expanded = read_table(spark, sf001, "survey_expanded")
    values = write_stage(rates.all_series_values(expanded), "series")
    bank = rates.higher_lower_bank(None, values=values) if mode == "higher_lower" else rates.guess_bank(expanded, values)
    bank = write_stage(bank, "bank")
    got = run_twice(
        lambda src, sink, cp, n: scores.MODES[mode](scores.run_live_scores(spark, src, mode, bank, sink, cp, n)),
        event_parts,
    )
    summaries = game.game_summaries(spark, sf001).where(f"mode = '{mode}'")
    if mode == "higher_lower":
        want = summaries.selectExpr("game_id", "player_id", "score", "last_streak AS streak", "best_streak",
                                    "answers AS answered")
    else:
        want = summaries
    assert rows_of_spark(got) == rows_of_spark(want)


def test_live_respondent_table_equals_upsert(spark, sf001, response_parts):
    got = run_twice(
        lambda src, sink, cp, n: respondents.run_respondent_table(spark, src, sink, cp, n), response_parts
    )
    want = preparation.upsert_survey_responses(spark, sf001)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_live_distribution_equals_batch(spark, sf001, response_parts):
    got = run_twice(
        lambda src, sink, cp, n: respondents.run_live_distribution(spark, src, "industry", sink, cp, n),
        response_parts,
    )
    from canvass.plans import streams

    want = streams.stream_dimension_distribution(spark, sf001)
    assert rows_of_spark(got) == rows_of_spark(want)
