"""Tests for warehouse tables and topics."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from railgauge.schemas import LONG, STRING, TableSpec, build_struct
from railgauge.session import create_local_df
from railgauge.sources import tables
from railgauge.sources.folders import Folder
from railgauge.sources.inputs import read_table
from railgauge.sources.tables import ROLL_UP, Load, Table
from tests.support import assert_same_rows, make_df, to_tuples

TABLE_SPEC = TableSpec(
    build_struct(line=STRING, time=LONG, note=STRING), ("line", "time"), "time"
)
YEAR = 365 * 86400


@pytest.fixture
def store(spark, tmp_path):
    return Table(spark, str(tmp_path / "store"), TABLE_SPEC)


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, TABLE_SPEC.schema)


def test_append_keeps_duplicates_unless_load_name_already_exists(store, rows):
    assert to_tuples(store.read()) == []
    for load_name in (None, "monday", "monday"):
        store.append(rows(("a", None, "x")), load_name)
    assert to_tuples(store.read()) == [("a", None, "x")] * 2


def test_insert_new_skips_existing_keys(store, rows):
    existing_rows = [
        ("a", 1, "old"),
        (None, 1, "old"),
        ("a", None, "old"),
        ("a", 30 * YEAR, "old"),
        ("a", 2**62, "old"),
    ]
    store.insert_new(rows(*existing_rows))
    store.insert_new(
        rows(*[(line, time, "new") for line, time, _ in existing_rows], ("b", 1, "new"))
    )
    assert_same_rows(store.read(), [*existing_rows, ("b", 1, "new")])


def test_revise_upserts_rows_and_keeps_earlier_versions_readable(store, rows):
    store.append(rows(("a", 1, "first"), (None, 2, "first")))
    store.revise(rows((None, 2, "second"), ("c", 3, "second")))
    store.revise(rows(("c", 3, None)), "third")
    current_rows = [("a", 1, "first"), (None, 2, "second"), ("c", 3, None)]
    assert_same_rows(store.read(), current_rows)
    assert_same_rows(
        store.read(before="third"), [*current_rows[:2], ("c", 3, "second")]
    )
    assert_same_rows(store.read_loads(store.compact()), current_rows)


def test_replace_supersedes_old_version_without_deleting_it(store, rows):
    old_load = store.append(rows(("a", 1, "x"), ("b", 2, "y")))
    store.replace(store.read().filter("line = 'b'"))
    assert to_tuples(store.read()) == [("b", 2, "y")]
    assert store.read_loads(old_load).count() == 2


def test_failed_write_leaves_table_unchanged(spark, store, rows):
    store.append(rows(("a", 1, "x")))
    failing_df = spark.range(3).select(
        F.lit("b").alias("line"),
        F.col("id").alias("time"),
        F.raise_error("lost").cast(STRING).alias("note"),
    )
    with pytest.raises(PySparkException):
        store.replace(failing_df, "attempt")
    assert to_tuples(store.read()) == [("a", 1, "x")]


def test_read_near_filters_to_matching_time_ranges(store, rows):
    store.append(
        rows(*[("a", time, None) for time in (5, 10, 20, 25, 9 * YEAR, 20 * YEAR)])
    )
    filtered_df = store.read(
        near=rows(("b", 10, None), ("b", 20, None), ("b", 20 * YEAR, None))
    )
    assert sorted(time for _, time, _ in to_tuples(filtered_df)) == [10, 20, 20 * YEAR]


def test_offsets_preserve_order_within_and_across_loads(spark, warehouse):
    topic = warehouse.topic("status_messages")
    for keys in ("dcab", "", "zy"):
        topic.send(
            make_df(spark, "msg_key STRING, msg_value STRING", zip(keys, keys)).orderBy(
                "msg_key"
            )
        )
    keys_by_offset = dict(to_tuples(topic.read().select("msg_offset", "msg_key")))
    assert (
        "".join(keys_by_offset[offset] for offset in sorted(keys_by_offset)) == "abcdyz"
    )


def test_read_table_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(Path(tmp_path, "nowhere")), "cursor_log")


def test_roll_ups_preserve_current_and_previous_versions(store, rows, monkeypatch):
    monkeypatch.setattr(tables, "ERA_LOADS", 3)
    rng, expected_notes = random.Random(2), {}
    for step in map(str, range(19)):
        previous_rows = [(*key, note) for key, note in expected_notes.items()]
        key = rng.choice(["a", None]), rng.choice([1, YEAR])
        if step == "10":
            store.replace(store.read(), step)
        elif key not in expected_notes:
            store.insert_new(rows((*key, expected_notes.setdefault(key, step))), step)
        elif rng.random() < 0.6:
            store.revise(
                rows((*key, expected_notes.pop(key))), step, deleted=F.lit(True)
            )
        else:
            expected_notes[key] = step
            store.revise(rows((*key, step)), step)
        assert_same_rows(
            store.read(), [(*key, note) for key, note in expected_notes.items()]
        )
        assert_same_rows(store.read(before=step), previous_rows)


def test_file_listing_and_scan_counts_stay_low_as_loads_accumulate(
    store, rows, monkeypatch
):
    first_load = store.append(rows(("a", 1, "x")))
    listed_entries = []
    original_children = Folder.children
    monkeypatch.setattr(
        Folder,
        "children",
        lambda folder: listed_entries.extend(names := original_children(folder))
        or names,
    )

    def measure_read_cost(num_loads):
        # Simulate a long history of batches and roll-ups by copying a single load.
        for load_number in range(store.recent_loads()[0].number + 1, num_loads):
            era, index_in_era = divmod(load_number, tables.ERA_LOADS)
            is_full_roll_up = not index_in_era and era.bit_count() == 1
            load = Load(
                load_number,
                "replace" if is_full_roll_up else "append",
                str(load_number) if index_in_era else ROLL_UP,
            )
            shutil.copytree(
                Path(store.path, first_load.folder), Path(store.path, load.folder)
            )
        listed_entries.clear()
        return len(store.unknown(rows(("b", 1, "y"))).inputFiles()), len(listed_entries)

    assert measure_read_cost(10) == (10, 10)
    file_count, entry_count = measure_read_cost(1067)
    assert file_count <= 20 and entry_count <= 3 * tables.ERA_LOADS
