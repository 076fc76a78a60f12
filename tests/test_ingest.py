"""Keyed tables, CSV interchange and streaming ingest on small built inputs with odd rows."""

import datetime as dt

import pytest
from pyspark.sql.types import _parse_datatype_string
from chartlake.sources import csv_tables


def test_csv_round_trip_keeps_nulls_empties_and_lines(spark, tmp_dir):
    schema = "track_id string, name string, available_markets array<string>, popularity int"
    rows = [("t1", None, None, None), ("t2", "", [], 0), ("t3", 'say "hi",\nnext line', ["US", "GB"], 7),
            ("t4", "  padded  ", ["FR"], 100),
            ("t5", "\\N", ["\\N"], 1), ("t6", "\\\\N", [], 1)]
    df = spark.createDataFrame(rows, schema)
    csv_tables.write_csv(df, f"{tmp_dir}/csv")
    back, rejected = csv_tables.read_csv(spark, f"{tmp_dir}/csv", _parse_datatype_string(schema))
    assert rejected.count() == 0
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def playlist_rows(spark, n_playlists, tracks):
    from chartlake.schemas import PLAYLIST_TRACKS

    rows = [{"playlist_id": f"p{p}", "position": i, "fetched_at": dt.datetime(2019, 1, 1 + p), "track": {"id": f"t{p}-{t}", "name": t}}
            for p in range(n_playlists) for i, t in enumerate(tracks)]
    names = spark.createDataFrame([(f"p{p}", f"List {p}", dt.datetime(2019, 1, 1)) for p in range(n_playlists)],
                                  "id string, name string, fetched_at timestamp_ntz")
    return spark.createDataFrame(rows, PLAYLIST_TRACKS), names
