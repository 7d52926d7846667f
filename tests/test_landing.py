"""Test jobs that ingest CSV and JSON files from landing directories. The malformed files are synthetic."""

import os
from decimal import Decimal
from queue import Queue

import pytest

from feedledger.cli import main
from feedledger.session import session_settings
from feedledger.sinks.locations import spool
from feedledger.sinks.partitioned import PartitionedTable
from feedledger.sources import folders
from feedledger.sources.landing import stream_files, read_landed_fetches
from feedledger.streaming import loader, tables
from feedledger.streaming.runner import StreamConfig
from tests.support import (
    DAY,
    to_multiset,
    executed_plans,
    make_csv_line,
    make_quote,
    stopping_in,
)


def write_landing_file(landing_dir, name, content, mtime=None):
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
    if mtime:
        os.utime(path, (mtime, mtime))


def test_load_folder_command_loads_files_and_reports_failure(spark, store, capsys):
    landing_dir = store.folder / "landing"
    store.seed([make_quote(feed) for feed in (1, 2, 3, 4)])
    for feed, content in {
        1: make_csv_line(7),
        2: "",
        3: make_csv_line(rate="s/c"),
    }.items():
        write_landing_file(landing_dir, f"feed_id={feed}/20250814.csv", content)
    write_landing_file(landing_dir, "feed_id=4/notes.csv", make_csv_line())

    assert (
        main(
            [
                "load-folder",
                f"--folder={landing_dir}",
                f"--target={store.target}",
                f"--audit={store.audit}",
            ]
        )
        == 1
    )
    assert "first feed 3 on 2025-08-14" in capsys.readouterr().err
    assert store.quotes("feed_id", "co_moeda") == {(1, 7): 1, (3, 1): 1, (4, 1): 1}
    assert len(store.messages()) == 3


def test_stream_ingests_corrections_and_empty_files_regardless_of_mtime(spark, store):
    landing_dir = store.folder / "landing 100% + ç"
    ledger_path = store.path("ledger")
    store.seed([make_quote(), make_quote(feed=2)])
    initial_files = {
        "feed_id=1/fetched_at=20250814-220000.000001/fetch_id=1": "",
        "feed_id=2/fetch_id=3": make_csv_line(5),
    }
    late_files = {
        "feed_id=1/fetched_at=20250814-220000.000000/fetch_id=2": make_csv_line(6),
        "feed_id=2/fetch_id=4": make_csv_line(7),
    }
    for files, mtime in ((initial_files, None), (late_files, 1000), ({}, None)):
        for name, content in files.items():
            write_landing_file(landing_dir, f"{name}/20250814.csv", content, mtime)
        stream_config = StreamConfig(str(landing_dir), store.path("checkpoint"))
        loader.start_folder_loader(
            spark, stream_config, store.target, store.audit, ledger_path
        ).awaitTermination()

    assert (
        store.quotes("feed_id", "co_moeda") == {(2, 7): 1}
        and len(store.messages()) == 4
    )
    current_files = sorted(
        loader.held_files(spark, store.target, ledger_path).collect()
    )
    assert current_files == [(1, DAY, 1, 2, 0, None), (2, DAY, 4, 2, 1, Decimal("1.5"))]


def test_each_json_file_gets_one_verdict_across_batches_and_replay(spark, store):
    landing_dir = store.folder / "landing"
    bodies = [b"[1,\n2]", b"[1]", b"[1,", b'["\xff", 2]', *[b""] * 8]
    stream_config = StreamConfig(
        str(landing_dir), store.path("checkpoint"), files_per_batch=1
    )
    for snapshot_ids in (range(3), range(3, len(bodies))):
        for snapshot_id in snapshot_ids:
            write_landing_file(
                landing_dir,
                f"endpoint_id=5/snapshot_id={snapshot_id}.json",
                bodies[snapshot_id],
                1000 + snapshot_id,
            )
        tables.start_folder_validator(
            spark, stream_config, store.path("verdicts"), min_rows=2
        ).awaitTermination()
        # Delete the last batch's commit file so that the batch is replayed on restart.
        for commit_file in store.folder.glob(
            f"checkpoint/commits/*{snapshot_ids[-1]}*"
        ):
            commit_file.unlink()

    expected_verdicts = [(2, "valido"), (1, "nvalido"), *[(None, "nvalido")] * 10]
    expected = {
        (snapshot_id, len(body), *verdict): 1
        for snapshot_id, (body, verdict) in enumerate(zip(bodies, expected_verdicts))
    }
    assert (
        to_multiset(
            spark.read.parquet(store.path("verdicts")),
            "snapshot_id",
            "byte_count",
            "qtd",
            "verdict",
        )
        == expected
    )


def collect_streamed_contents(spark, source, checkpoint):
    """Run a file stream until it catches up and return the sorted contents of the files it emitted."""
    rows = []
    stream_config = StreamConfig(str(source), checkpoint)
    stream_files(
        spark,
        stream_config,
        ".csv",
        lambda batch_df, _: rows.extend(batch_df.collect()),
    ).awaitTermination()
    return sorted(row.content.decode() for row in rows)


def test_stream_keeps_no_per_file_state_in_memory(spark, store):
    landing_dir = store.folder / "landing"
    for feed in range(200):
        write_landing_file(landing_dir, f"feed_id={feed}/20250814.csv", str(feed))

    assert collect_streamed_contents(
        spark, landing_dir, store.path("checkpoint")
    ) == sorted(map(str, range(200)))
    # Spark keeps every entry of the file source's metadata log in memory.
    assert (
        0
        < sum(
            log.read_text().count('"path"')
            for log in store.folder.glob("checkpoint/sources/*/[0-9]*")
        )
        < 20
    )


def test_stream_resumes_after_crash_and_audits_each_file_once(spark, store):
    landing_dir = store.folder / "landing"
    stream_config = StreamConfig(str(landing_dir), store.path("checkpoint"))
    write_landing_file(landing_dir, "feed_id=1/20250814.csv", make_csv_line(5))
    with stopping_in(PartitionedTable, "append"):
        loader.start_folder_loader(
            spark, stream_config, store.target, store.audit
        ).awaitTermination()
    write_landing_file(landing_dir, "feed_id=2/20250814.csv", make_csv_line(6))
    loader.start_folder_loader(
        spark, stream_config, store.target, store.audit
    ).awaitTermination()

    assert (
        store.quotes("feed_id", "co_moeda") == {(1, 5): 1, (2, 6): 1}
        and len(store.messages()) == 2
    )


def test_uncommitted_listing_does_not_duplicate_verdicts(spark, store):
    landing_dir = store.folder / "landing"
    name = "endpoint_id=5/snapshot_id=1.json"
    write_landing_file(landing_dir, name, "[1]")
    # Simulate the output that a finished task leaves behind when its job is killed before committing.
    orphaned_task_dir = store.path(
        "checkpoint/listed/_temporary/0/task_202508142200_0001_m_000000"
    )
    spark.createDataFrame([(str(landing_dir / name),)], "path string").coalesce(
        1
    ).write.parquet(orphaned_task_dir)

    stream_config = StreamConfig(str(landing_dir), store.path("checkpoint"))
    tables.start_folder_validator(
        spark, stream_config, store.path("verdicts")
    ).awaitTermination()
    assert to_multiset(spark.read.parquet(store.path("verdicts")), "snapshot_id") == {
        (1,): 1
    }


def test_running_stream_discovers_new_files(spark, store):
    landing_dir = store.folder / "landing"
    batches = Queue()
    write_landing_file(landing_dir, "first.csv", "first")
    assert collect_streamed_contents(spark, landing_dir, store.path("checkpoint")) == [
        "first"
    ]

    stream_config = StreamConfig(
        str(landing_dir), store.path("checkpoint"), every="1 second"
    )
    query = stream_files(
        spark,
        stream_config,
        ".csv",
        lambda batch_df, _: batches.put(to_multiset(batch_df, "path")),
    )
    try:
        for name in ("second.csv", "third.csv"):
            write_landing_file(landing_dir, name, "")
            assert batches.get(timeout=120) == {(str(landing_dir / name),): 1}
    finally:
        query.stop()


def test_checkpoint_keeps_its_original_listing_mode(spark, store):
    landing_dir = store.folder / "landing"
    write_landing_file(landing_dir, "a/first.csv", "")
    assert collect_streamed_contents(
        spark, landing_dir / "*", store.path("by pattern")
    ) == [""]
    write_landing_file(landing_dir, "a/second.csv", "second")
    assert collect_streamed_contents(spark, landing_dir, store.path("by pattern")) == [
        "second"
    ]

    assert collect_streamed_contents(spark, landing_dir, store.path("by folder")) == [
        "",
        "second",
    ]
    with pytest.raises(ValueError, match="not a folder"):
        collect_streamed_contents(spark, landing_dir / "*", store.path("by folder"))


def test_large_directory_is_listed_in_batches_skipping_hidden_and_partial_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "WALK_ENTRIES", 3)
    expected_names = [
        "top.csv",
        "_part=1/a.csv",
        "named.csv/a.csv",
        *(f"hot/{index}/deep/a.csv" for index in range(9)),
    ]
    for name in [
        *expected_names,
        ".a.csv",
        "_a.csv",
        "_temporary/a.csv",
        "b._COPYING_/a.csv",
        "hot/a.csv.partial",
    ]:
        write_landing_file(tmp_path, name, name)

    tree = folders.FileTree.find(spark, str(tmp_path))
    files_df = tree.read(tree.paths(".csv", spool))
    assert to_multiset(files_df, "path", "content") == {
        (str(tmp_path / name), name.encode()): 1 for name in expected_names
    }


def test_missing_file_is_not_treated_as_empty(spark, tmp_path):
    tree = folders.FileTree.find(spark, str(tmp_path))
    missing_paths_df = spark.createDataFrame(
        [(str(tmp_path / "gone.csv"),)], "path string"
    )
    with pytest.raises(Exception, match="FileNotFoundError"):
        tree.read(missing_paths_df).collect()
    with session_settings(spark, {"spark.sql.files.ignoreMissingFiles": "true"}):
        assert tree.read(missing_paths_df).collect() == []


def test_batch_directory_read_matches_glob_read_without_file_index_or_stream(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing 100% + ç"
    for feed in range(40):
        write_landing_file(
            landing_dir,
            f"feed_id={feed}/20250814.csv",
            make_csv_line(feed) if feed % 4 else "",
        )
    listed_by_spark = to_multiset(read_landed_fetches(spark, f"{landing_dir}/*"))

    monkeypatch.setattr(
        StreamConfig, "start", lambda *_: pytest.fail("a stream was started")
    )
    with executed_plans(spark) as plans:
        listed_by_tasks = to_multiset(read_landed_fetches(spark, str(landing_dir)))
    assert plans and not any("binaryFile" in plan for plan in plans)
    assert len(listed_by_tasks) == 40 and listed_by_tasks == listed_by_spark
