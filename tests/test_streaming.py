"""The ingest stream on landed message files: several micro-batches,
restart from the checkpoint, a replayed batch, a meter listed between
batches, and the per-meter state."""

from __future__ import annotations

import os


from meterlake.operators import messages as msg
from meterlake.operators.meters import resolve_meters
from meterlake.streaming import ingest, last_seen

from .rows import meter_line, meter_lines_df, messages_df

T = "2024-01-05 10:15:00.123456"


def land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def loader(path):
    return lambda spark: spark.read.parquet(path)


def run(spark, source, meters_path, out, **kw):
    stream = ingest.file_message_stream(spark, f"{source}/*", max_files_per_trigger=1)
    ingest.start_ingest_stream(stream, loader(meters_path), f"{out}/tables", f"{out}/cp", **kw).awaitTermination()


def sinks(spark, out):
    return {s: ingest.read_sink(spark, f"{out}/tables", s) for s in ingest.SINKS}


def test_routes_cover_every_message_once_across_batches_and_restarts(spark, scratch):
    meters_path = f"{scratch}/meters"
    meter_lines_df(spark, [meter_line("M1")]).write.parquet(meters_path)
    source = f"{scratch}/landing"
    first = messages_df(spark, [("2024-01-05 11:00:00", f"{T};1.5;M1"),
                                ("2024-01-05 11:00:01", f"{T};1.5;MX"),
                                ("2024-01-05 11:00:02", f"{T},1.5,M1")])
    land(first, source, "a")
    run(spark, source, meters_path, f"{scratch}/out")
    got = sinks(spark, f"{scratch}/out")
    assert [r["msg_seq"] for r in got["enriched"].collect()] == [0]
    assert [r["msg_seq"] for r in got["unknown_meter"].collect()] == [1]
    assert [(r["msg_seq"], r["reason"]) for r in got["malformed"].collect()] == [(2, "field_count")]

    # A second file lands; the restarted query only processes that file.
    second = messages_df(spark, [("2024-01-06 00:00:10", "2024-01-05 23:59:50;2;M1"),
                                 ("2024-01-06 00:00:11", "2024-01-05 23:59:50;2;M1")], first_seq=3)
    land(second, source, "b")
    run(spark, source, meters_path, f"{scratch}/out")
    got = sinks(spark, f"{scratch}/out")
    enriched = sorted((r["msg_seq"], str(r["day"])) for r in got["enriched"].collect())
    assert enriched == [(0, "2024-01-05"), (3, "2024-01-06"), (4, "2024-01-06")]
    total = sum(df.count() for df in got.values())
    assert total == 5


def test_replayed_batch_replaces_its_own_output(spark, scratch):
    dim_lines = meter_lines_df(spark, [meter_line("M1")])
    batch = messages_df(spark, [("2024-01-05 11:00:00", f"{T};1.5;M1"),
                                ("2024-01-05 11:00:01", f"{T};x;M1")])
    out = f"{scratch}/tables"
    process = ingest.batch_processor(lambda s: dim_lines, out)
    process(batch, 7)
    process(batch, 7)
    assert ingest.read_sink(spark, out, "enriched").count() == 1
    assert ingest.read_sink(spark, out, "malformed").count() == 1
    assert ingest.read_sink(spark, out, "unknown_meter").count() == 0


def test_meter_listed_between_batches_only_places_later_messages(spark, scratch):
    meters_path = f"{scratch}/meters"
    meter_lines_df(spark, [meter_line("M1"), meter_line("MX")],
                   ["2023-12-01 00:00:00", "2024-01-05 12:00:00"]).write.parquet(meters_path)
    source = f"{scratch}/landing"
    land(messages_df(spark, [("2024-01-05 11:00:00", f"{T};1.5;MX")]), source, "a")
    land(messages_df(spark, [("2024-01-05 13:00:00", f"{T};1.5;MX")], first_seq=1), source, "b")
    run(spark, source, meters_path, f"{scratch}/out")
    got = sinks(spark, f"{scratch}/out")
    assert [r["msg_seq"] for r in got["unknown_meter"].collect()] == [0]
    assert [r["msg_seq"] for r in got["enriched"].collect()] == [1]


def test_stream_and_batch_route_the_same_way(spark, scratch):
    lines = [meter_line("M1"), meter_line("M2", f2="Late meter")]
    meters_path = f"{scratch}/meters"
    meter_lines_df(spark, lines, ["2023-12-01 00:00:00", "2024-01-05 12:00:00"]).write.parquet(meters_path)
    payloads = [f"{T};1.5;M1", f"{T};1.5;M2", f"{T};;M1", f"junk;1;M1", f"{T};1,5;M1",
                f"{T};1.5;m1", f"{T};1.5;M1;", f"{T};1.5;M1;x", "free text"]
    rows = [(f"2024-01-05 1{i % 4}:00:0{i}", p) for i, p in enumerate(payloads)]
    batch = messages_df(spark, rows)
    land(batch, f"{scratch}/landing", "a")
    run(spark, f"{scratch}/landing", meters_path, f"{scratch}/out")
    got = sinks(spark, f"{scratch}/out")
    streamed = {r["msg_seq"]: "enriched" for r in got["enriched"].collect()}
    streamed.update({r["msg_seq"]: "unknown_meter" for r in got["unknown_meter"].collect()})
    streamed.update({r["msg_seq"]: "malformed" for r in got["malformed"].collect()})
    dim = resolve_meters(spark.read.parquet(meters_path))
    batch_routes = {r["msg_seq"]: r["route"] for r in msg.route_messages(batch, dim).collect()}
    assert streamed == batch_routes
    assert batch_routes[0] == "enriched"
    assert batch_routes[1] == "unknown_meter"
    assert [batch_routes[i] for i in range(2, 9)] == ["malformed"] * 3 + ["unknown_meter", "enriched", "malformed", "malformed"]


def test_last_seen_state_survives_restart_and_counts_late_messages(spark, scratch):
    meters_path = f"{scratch}/meters"
    meter_lines_df(spark, [meter_line("M1")]).write.parquet(meters_path)
    source = f"{scratch}/landing"
    out, cp = f"{scratch}/state", f"{scratch}/cp"

    def go():
        stream = ingest.file_message_stream(spark, f"{source}/*", max_files_per_trigger=1)
        last_seen.start_last_seen_stream(stream, loader(meters_path), out, cp).awaitTermination()

    land(messages_df(spark, [("2024-01-05 11:00:00", "2024-01-05 10:00:00;1;M1")]), source, "a")
    go()
    land(messages_df(spark, [("2024-01-06 11:00:00", "2024-01-03 10:00:00;1;M1"),
                             ("2024-01-06 11:00:01", "2024-01-05 10:00:00;1;M1")], first_seq=1),
         source, "b")
    go()
    row = last_seen.current_last_seen(spark, out).collect()
    assert len(row) == 1
    assert row[0]["readings"] == 3
    assert str(row[0]["last_seen"]) == "2024-01-05 10:00:00"
    assert str(row[0]["last_arrival"]) == "2024-01-06 11:00:01"


def test_folded_last_seen_follows_meters_listed_while_running(spark, scratch):
    meters_path = f"{scratch}/meters"
    meter_lines_df(spark, [meter_line("M1")]).write.parquet(f"{meters_path}/p1")
    source = f"{scratch}/landing"
    land(messages_df(spark, [("2024-01-05 11:00:00", "2024-01-05 10:00:00;1;M1"),
                             ("2024-01-05 11:00:01", "2024-01-05 10:00:00;1;M1")]), source, "a")
    stream = ingest.file_message_stream(spark, f"{source}/*", max_files_per_trigger=1)
    meters = lambda s: s.read.option("recursiveFileLookup", "true").parquet(meters_path)
    query = ingest.start_ingest_stream(stream, meters, f"{scratch}/tables", f"{scratch}/cp",
                                       available_now=False, processing_time="1 second")
    try:
        query.processAllAvailable()
        meter_lines_df(spark, [meter_line("M1"), meter_line("M2")],
                       ["2023-12-01 00:00:00", "2024-01-05 12:00:00"]).write.parquet(f"{meters_path}/p2")
        land(messages_df(spark, [("2024-01-05 13:00:00", "2024-01-03 10:00:00;1;M2"),
                                 ("2024-01-05 13:00:01", "2024-01-05 10:00:00;2;M1")], first_seq=2),
             source, "b")
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r["meter_id"]: (r["readings"], str(r["last_seen"]))
           for r in last_seen.fold_last_seen(spark, f"{scratch}/tables").collect()}
    assert got == {"M1": (3, "2024-01-05 10:00:00"), "M2": (1, "2024-01-03 10:00:00")}
    # A replayed batch replaces its partial, so counts do not grow.
    routed_again = ingest.batch_processor(meters, f"{scratch}/tables")
    routed_again(messages_df(spark, [("2024-01-05 11:00:00", "2024-01-05 10:00:00;1;M1"),
                                     ("2024-01-05 11:00:01", "2024-01-05 10:00:00;1;M1")]), 0)
    again = {r["meter_id"]: r["readings"] for r in last_seen.fold_last_seen(spark, f"{scratch}/tables").collect()}
    assert again == {"M1": 3, "M2": 1}


def test_compaction_keeps_the_fold_unchanged(spark, scratch):
    dim_lines = meter_lines_df(spark, [meter_line("M1"), meter_line("M2")])
    out = f"{scratch}/tables"
    process = ingest.batch_processor(lambda s: dim_lines, out)
    process(messages_df(spark, [("2024-01-05 11:00:00", "2024-01-05 10:00:00;1;M1")]), 0)
    process(messages_df(spark, [("2024-01-05 12:00:00", "2024-01-05 11:00:00;1;M2")], 1), 1)
    before = sorted(map(tuple, last_seen.fold_last_seen(spark, out).collect()))
    assert last_seen.compact_last_seen(spark, out) == 1
    process(messages_df(spark, [("2024-01-06 12:00:00", "2024-01-04 11:00:00;1;M1")], 2), 2)
    after = {r["meter_id"]: (r["readings"], str(r["last_seen"]), str(r["last_arrival"]))
             for r in last_seen.fold_last_seen(spark, out).collect()}
    assert len(before) == 2
    assert after == {"M1": (2, "2024-01-05 10:00:00", "2024-01-06 12:00:00"),
                     "M2": (1, "2024-01-05 11:00:00", "2024-01-05 12:00:00")}
    assert last_seen.compact_last_seen(spark, out) == 2
    again = {r["meter_id"]: r["readings"] for r in last_seen.fold_last_seen(spark, out).collect()}
    assert again == {"M1": 2, "M2": 1}


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch):
    from meterlake.plans import stream

    from .conftest import data_dir

    root = data_dir("sf0.001")
    for name in ("messages", "meter_lines"):
        spark.read.parquet(f"{root}/{name}.parquet").repartition(3).write.parquet(
            f"{scratch}/tables/{name}.parquet")
    from_folder = stream.stream_ingest_messages(spark, f"{scratch}/tables")
    from_file = stream.stream_ingest_messages(spark, root)
    assert sorted(r["msg_seq"] for r in from_folder.collect()) == sorted(
        r["msg_seq"] for r in from_file.collect())


def test_route_mismatches_flag_stream_and_batch_disagreement(spark, scratch):
    from meterlake.operators import messages as msg_ops

    # The stream ran before M2 was listed; the batch router sees M2 listed early.
    before = meter_lines_df(spark, [meter_line("M1")])
    after = meter_lines_df(spark, [meter_line("M1"), meter_line("M2")])
    batch = messages_df(spark, [("2024-01-05 11:00:00", f"{T};1.5;M1"),
                                ("2024-01-05 11:00:01", f"{T};1.5;M2"),
                                ("2024-01-05 11:00:02", "junk")])
    out = f"{scratch}/tables"
    ingest.batch_processor(lambda s: before, out)(batch, 0)
    from meterlake.plans.stream import stored_routes

    batch_routes = msg_ops.route_messages(batch, resolve_meters(after)).select("msg_seq", "route")
    got = [tuple(r) for r in msg_ops.route_mismatches(stored_routes(spark, out), batch_routes).collect()]
    assert got == [(1, "unknown_meter", "enriched")]
    same = msg_ops.route_messages(batch, resolve_meters(before)).select("msg_seq", "route")
    assert msg_ops.route_mismatches(stored_routes(spark, out), same).count() == 0


def test_closed_days_are_merged_once_and_read_the_same(spark, scratch):
    out = f"{scratch}/tables"
    process = ingest.batch_processor(lambda s: meter_lines_df(s, [meter_line("M1")]), out)
    texts = [f"{T};1.5;M1", f"{T};1.5;MX", "broken"]
    send = lambda n, *days: process(messages_df(spark, [(f"{d} 11:00:0{i}", t) for d in days for i, t in enumerate(texts)], 100 * n), n)
    held = lambda: {s: sorted(map(tuple, ingest.read_sink(spark, out, s).select("msg_seq", "batch_id", "day").collect())) for s in ingest.SINKS}
    assert ingest.close_days(spark, out, "2024-01-06") == 0
    for n, days in enumerate((["2024-01-05"], ["2024-01-05"], ["2024-01-05", "2024-01-06"], ["2024-01-06"])):
        send(n, *days)
    before = held()
    assert ingest.close_days(spark, out, "2024-01-06") == 1 and ingest.close_days(spark, out, "2024-01-06") == 0
    assert held() == before
    files = ingest.read_sink(spark, out, "enriched").where("day = '2024-01-05'").inputFiles()
    assert len([f for f in files if "day=2024-01-05" in f and "/closed/" in f]) == 1
    assert not [f for f in files if "batch_id=0/" in f or "batch_id=1/" in f]
    # A late batch of a merged day, and a run that died before it listed its days.
    send(4, "2024-01-05")
    ingest.read_sink(spark, out, "enriched").limit(1).write.parquet(f"{out}/closed/enriched/run=1")
    after = held()
    assert {s: len(rows) for s, rows in after.items()} == {s: len(rows) + 1 for s, rows in before.items()}
    assert ingest.close_days(spark, out, "2024-01-07") == 2 and held() == after


def test_stream_follows_the_published_meter_file(spark, scratch):
    from meterlake.plans import stream
    from meterlake.plans.ingest import publish_meter_snapshot

    root, files = f"{scratch}/in", f"{scratch}/published"
    publish_meter_snapshot(spark, meter_lines_df(spark, [meter_line("M1")]), files, "0001")
    messages_df(spark, [("2024-01-05 11:00:00", f"{T};1.5;M2"), ("2024-01-05 11:00:00", f"{T};1.5;M1")]).coalesce(1).write.mode(
        "overwrite").parquet(f"{root}/messages.parquet")
    assert [r["msg_seq"] for r in stream.stream_ingest_messages(spark, root, files).collect()] == [1]
    publish_meter_snapshot(spark, meter_lines_df(spark, [meter_line("M1"), meter_line("M2")]), files, "0002")
    messages_df(spark, [("2024-01-05 12:00:00", f"{T};1.5;M2")], first_seq=2).coalesce(1).write.mode("append").parquet(
        f"{root}/messages.parquet")
    assert sorted(r["msg_seq"] for r in stream.stream_ingest_messages(spark, root, files).collect()) == [1, 2]


def routed_in_memory(spark, scratch, monkeypatch):
    """What a micro-batch of one message per route keeps in memory."""
    kept, write = [], ingest.write_routed_batch

    def noted(routed, *rest):
        kept.append((routed.columns, {r["route"]: r["payload"] for r in routed.collect()}))
        write(routed, *rest)

    monkeypatch.setattr(ingest, "write_routed_batch", noted)
    batch = messages_df(spark, [("2024-01-05 11:00:00", f"{T};1.5;M1"), ("2024-01-05 11:00:01", f"{T};1.5;MX"),
                                ("2024-01-05 11:00:02", "broken")])
    ingest.batch_processor(lambda s: meter_lines_df(s, [meter_line("M1")]), f"{scratch}/tables")(batch, 0)
    return kept[0]


def test_a_batch_gets_its_attributes_when_it_is_written(spark, scratch, monkeypatch):
    columns, _ = routed_in_memory(spark, scratch, monkeypatch)
    assert "street_address" not in columns
    assert [r["street_address"] for r in ingest.read_sink(spark, f"{scratch}/tables", "enriched").collect()] == ["Mill Street 4"]


def test_a_batch_keeps_the_text_of_malformed_messages_only(spark, scratch, monkeypatch):
    _, texts = routed_in_memory(spark, scratch, monkeypatch)
    assert texts == {"enriched": None, "unknown_meter": None, "malformed": "broken"}
    assert [r["data"] for r in ingest.read_sink(spark, f"{scratch}/tables", "malformed").collect()] == ["broken"]
