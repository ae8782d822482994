"""Jobs without a reference statement, checked against plain-Python versions of their rules."""

import json
import os

import pandas as pd
import pytest

from streamkit.plans import cars, lines, music


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def _multiset(rows):
    return sorted(rows, key=repr)


def test_topic_messages_carry_upper_cased_and_json_payloads(spark, tables):
    parsed = [r.asDict() for r in cars.feed_parse(spark, tables).collect()]
    keyed = [tuple(r) for r in cars.to_topic_keyed(spark, tables).collect()]
    assert _multiset(keyed) == _multiset([(None if p["Name"] is None else p["Name"].upper(), p["Name"]) for p in parsed])
    as_json = [(k, json.loads(v)) for k, v in cars.to_topic_json(spark, tables).collect()]
    expected = [(p["Name"], {f: p[f] for f in ("Name", "Horsepower", "Origin") if p[f] is not None}) for p in parsed]
    assert _multiset(as_json) == _multiset(expected)


def test_upper_cased_lines(spark, tables):
    values = pd.read_parquet(f"{tables}/socket_lines.parquet").value
    got = [tuple(r) for r in lines.upper_to_topic(spark, tables).collect()]
    assert _multiset(got) == _multiset([(None, v.upper()) for v in values])


def test_time_bounded_left_join_of_streams(spark, tables):
    players = pd.read_parquet(f"{tables}/guitar_players.parquet")
    bands = pd.read_parquet(f"{tables}/bands.parquet")
    day, hour = pd.Timedelta(days=1), pd.Timedelta(hours=1)
    final_mark = max(players.arrived_at.max(), bands.arrived_at.max()) - hour
    arrivals = dict(zip(bands.id, bands.arrived_at))
    matched, must_appear = {}, set()
    for pid, band, arrived in zip(players.id, players.band, players.arrived_at):
        band_arrived = arrivals.get(band) if pd.notna(band) else None
        if band_arrived is not None and abs(band_arrived - arrived) <= day:
            matched[pid] = int(band)
        elif arrived + day < final_mark:
            must_appear.add(pid)
    rows = music.stream_stream_left(spark, tables).collect()
    ids = [r["player_id"] for r in rows]
    assert len(ids) == len(set(ids))
    got_matched = {r["player_id"]: r["band_id"] for r in rows if r["band_id"] is not None}
    assert got_matched == matched
    unmatched = {r["player_id"] for r in rows if r["band_id"] is None}
    assert must_appear <= unmatched
    assert not unmatched & set(matched)


def test_time_bounded_full_join_of_streams(spark, tables):
    players = pd.read_parquet(f"{tables}/guitar_players.parquet")
    bands = pd.read_parquet(f"{tables}/bands.parquet")
    day, hour = pd.Timedelta(days=1), pd.Timedelta(hours=1)
    final_mark = max(players.arrived_at.max(), bands.arrived_at.max()) - hour
    band_arrivals = dict(zip(bands.id, bands.arrived_at))
    pairs = set()
    for pid, band, arrived in zip(players.id, players.band, players.arrived_at):
        if pd.notna(band) and band in band_arrivals and abs(band_arrivals[band] - arrived) <= day:
            pairs.add((pid, int(band)))
    matched_bands = {b for _, b in pairs}
    lonely_bands = {b for b, a in band_arrivals.items() if b not in matched_bands and a + day < final_mark}
    rows = music.stream_stream_full(spark, tables).collect()
    got_pairs = {(r["player_id"], r["band_id"]) for r in rows if r["player_id"] is not None and r["band_id"] is not None}
    assert got_pairs == pairs
    got_lonely_bands = {r["band_id"] for r in rows if r["player_id"] is None}
    assert lonely_bands <= got_lonely_bands
    assert not got_lonely_bands & matched_bands


def test_time_bounded_right_join_of_streams(spark, tables):
    players = pd.read_parquet(f"{tables}/guitar_players.parquet")
    bands = pd.read_parquet(f"{tables}/bands.parquet")
    day, hour = pd.Timedelta(days=1), pd.Timedelta(hours=1)
    final_mark = max(players.arrived_at.max(), bands.arrived_at.max()) - hour
    band_arrivals = dict(zip(bands.id, bands.arrived_at))
    pairs = {(pid, int(band)) for pid, band, arrived in zip(players.id, players.band, players.arrived_at)
             if pd.notna(band) and band in band_arrivals and abs(band_arrivals[band] - arrived) <= day}
    matched_bands = {b for _, b in pairs}
    rows = music.stream_stream_right(spark, tables).collect()
    assert {(r["player_id"], r["band_id"]) for r in rows if r["player_id"] is not None} == pairs
    alone = [r["band_id"] for r in rows if r["player_id"] is None]
    assert len(alone) == len(set(alone))
    assert not set(alone) & matched_bands
    assert {b for b, a in band_arrivals.items() if b not in matched_bands and a + day < final_mark} <= set(alone)
