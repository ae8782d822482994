"""Stream-stream joins whose pairs come in different micro-batches, against plain Python."""

import datetime as dt

import pytest

from streamkit.plans import music

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _hours(n: float) -> dt.datetime:
    return START + dt.timedelta(hours=n)


# Made-up players and bands: the player first, the band first, together, too far apart, and unmatched on either side.
PLAYERS = [(1, 10, 1), (2, 11, 40), (3, 12, 20), (4, 13, 2), (5, None, 3), (6, 99, 5), (7, 10, 20), (8, None, 119)]
BANDS = [(10, 12), (11, 20), (12, 20), (13, 60), (14, 4), (15, 120)]


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feeds"))
    players = [(i, f"p{i}", band, [1], _hours(h)) for i, band, h in PLAYERS]
    spark.createDataFrame(players, "id long, name string, band long, guitars array<long>, arrived_at timestamp").write.parquet(f"{folder}/guitar_players.parquet")
    bands = [(i, f"b{i}", None, 1990, _hours(h)) for i, h in BANDS]
    spark.createDataFrame(bands, "id long, name string, hometown string, year long, arrived_at timestamp").write.parquet(f"{folder}/bands.parquet")
    return folder


def _expected(how: str) -> set:
    near = 24 if how != "inner" else 10**6
    pairs = {(p, b) for p, band, t in PLAYERS for b, u in BANDS if band == b and abs(t - u) <= near}
    closed = max(t for *_, t in PLAYERS + BANDS) - 1 - 24  # unmatched rows older than this have been emitted
    if how in ("left", "full"):
        pairs |= {(p, None) for p, _, t in PLAYERS if t < closed and p not in {x for x, _ in pairs}}
    if how in ("right", "full"):
        pairs |= {(None, b) for b, t in BANDS if t < closed and b not in {y for _, y in pairs}}
    return pairs


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_pairs_split_over_batches_are_found_once(spark, feeds, how):
    if how == "inner":
        joined = music.stream_stream_inner(spark, feeds, slices=4)
    else:
        joined = music.stream_stream_outer(spark, feeds, how, slices=4)
    found = [(r["player_id"], r["band_id"]) for r in joined.collect()]
    assert len(found) == len(set(found))
    assert set(found) == _expected(how)
