"""Test that a refresh limits shuffle volume and write amplification without losing rows."""

import csv
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, lit

from freightloom.operators import key_filter, lookup
from freightloom.operators.views import build_flat_export
from freightloom.plans.changes.merge import merge_shipments
from freightloom.plans.changes.refresh import refresh_dashboard
from freightloom.sources import keyed
from freightloom.sources.csv_files import publish_csv_at
from freightloom.sources.folders import Folder
from freightloom.sources.keyed import KeyedTable
from freightloom.sources.outputs import Output
from freightloom.sources.tables import read_tables
from tests.builders import (
    customer,
    make_dataframe,
    make_message,
    make_shipment,
    make_star_schema,
    collect_tuples,
    warehouse,
    write_tables,
)

EXPECTED_REFRESHED_NAMES = [
    (1, "Shop 1"),
    (2, "New 2"),
    (3, "Shop 3"),
    (4, "Shop 3"),
    (5, "Shop 1"),
]


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """A session with broadcast joins disabled to simulate large tables."""
    monkeypatch.setattr(lookup, "TINY_TABLE_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def star_and_feeds(spark):
    """Customer 2 is renamed and 1 is resent unchanged; shipment 3 changes customer and 5 is new."""
    customer_by_shipment = {1: 1, 2: 2, 3: 1, 4: 3}
    star = make_star_schema(
        spark,
        [
            make_shipment(n, customer=customer_id)
            for n, customer_id in customer_by_shipment.items()
        ],
    )
    feeds = {
        "customer_feed": [customer(1), customer(2, "New 2")],
        "shipment_feed": [make_shipment(3, customer=3), make_shipment(5)],
    }
    return star, *(
        make_dataframe(
            spark,
            name,
            [make_message(n, "2026-04-01", row) for n, row in enumerate(rows)],
        )
        for name, rows in feeds.items()
    )


def count_shuffled_rows(spark, action) -> int:
    sc, job_tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def read_customer_names(files) -> list[tuple[int, str]]:
    rows = (
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    )
    return sorted((int(row["shipment_id"]), row["customer_name"]) for row in rows)


def test_initial_refresh_writes_unchanged_rows_to_csv_once(star_and_feeds, tmp_path):
    refresh_dashboard(*star_and_feeds, f"{tmp_path}/star", f"{tmp_path}/flat")
    assert read_customer_names(tmp_path.glob("flat/*.csv")) == EXPECTED_REFRESHED_NAMES
    assert read_customer_names(tmp_path.glob("flat.versions/*/*.csv")) == [
        (2, "Shop 2"),
        (3, "Shop 1"),
    ]


def test_failure_while_moving_export_files_loses_no_rows(star_and_feeds, tmp_path):
    def move_then_fail(folder, name, new_name):
        original_move(folder, name, new_name)
        if name.endswith(".csv"):
            raise OSError("simulated stop")

    original_move = Folder.move
    output_dirs = (f"{tmp_path}/star", f"{tmp_path}/flat")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="simulated stop"
    ):
        patch.setattr(Folder, "move", move_then_fail)
        refresh_dashboard(*star_and_feeds, *output_dirs)
    assert not (tmp_path / "flat").exists()
    refresh_dashboard(*star_and_feeds, *output_dirs)
    assert read_customer_names(tmp_path.glob("flat/*.csv")) == EXPECTED_REFRESHED_NAMES


def test_initial_refresh_includes_previously_merged_changes(
    spark, star_and_feeds, tmp_path
):
    star = star_and_feeds[0]
    earlier_feed_df = make_dataframe(
        spark,
        "shipment_feed",
        [make_message(9, "2026-03-31", make_shipment(1, customer=3))],
    )
    merge_shipments(star.shipments, earlier_feed_df, vars(star), f"{tmp_path}/star")
    refresh_dashboard(*star_and_feeds, f"{tmp_path}/star", f"{tmp_path}/flat")
    assert read_customer_names(tmp_path.glob("flat/*.csv")) == [
        (1, "Shop 3"),
        *EXPECTED_REFRESHED_NAMES[1:],
    ]


def test_existing_export_is_preserved_when_retained_files_are_missing(spark, tmp_path):
    publish_csv_at(spark.range(1), f"{tmp_path}/flat")
    original_files = set(tmp_path.glob("flat/*.csv"))
    with pytest.raises(FileNotFoundError):
        publish_csv_at(spark.range(2), f"{tmp_path}/flat", kept=["gone.csv"])
    assert set(tmp_path.glob("flat/*.csv")) == original_files


@pytest.mark.parametrize(
    "threshold", ["-1", "8k"], ids=["filtered keys", "broadcast keys"]
)
def test_upsert_across_all_partitions_shuffles_few_rows(
    as_if_huge, tmp_path, monkeypatch, threshold
):
    def measure_upsert_shuffle(ids, value):
        updates_df = as_if_huge.range(ids.start, ids.stop, ids.step, 2).withColumn(
            "value", lit(value)
        )
        return count_shuffled_rows(as_if_huge, lambda: table.upsert(updates_df))

    monkeypatch.setattr(keyed, "ROWS_PER_PART", 2000)
    as_if_huge.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    table = KeyedTable(Output(as_if_huge, str(tmp_path)), "numbers", ["id"])
    initial_ids = range(20_000)
    changed_ids = range(0, 22_000, 100)
    assert measure_upsert_shuffle(initial_ids, "old") < 200
    assert len(changed_ids) <= measure_upsert_shuffle(changed_ids, "new") < 2000
    expected = dict.fromkeys(initial_ids, "old") | dict.fromkeys(changed_ids, "new")
    assert sorted(collect_tuples(table.read())) == sorted(expected.items())


def test_upsert_of_unclustered_rows_writes_one_file_per_partition(
    as_if_huge, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "ROWS_PER_PART", 200)
    output = Output(as_if_huge, str(tmp_path))
    table = KeyedTable(output, "numbers", ["id"])
    table.upsert(as_if_huge.range(1000).repartition(12, "id"))
    assert len(table.read().inputFiles()) == len(output.folders("numbers")) > 1


def test_key_filter_has_no_false_negatives_and_is_not_saturated_by_new_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(key_filter, "WORDS", 16)
    target_df = spark.range(0, 10_000, 2)
    shared_ids = range(0, 10_000, 100)
    keys_df = spark.range(1, 10_000, 2).union(
        spark.range(shared_ids.start, shared_ids.stop, shared_ids.step)
    )
    flagged_df = key_filter.build_shared_key_filter(
        target_df, keys_df.select(col("id").cast("int"))
    ).flag(target_df, "hit")
    matched_ids = {
        row_id for (row_id,) in collect_tuples(flagged_df.where("hit"), "id")
    }
    assert set(shared_ids) <= matched_ids and len(matched_ids) < 400


def test_shipments_with_hot_customer_keys_are_not_shuffled(as_if_huge, tmp_path):
    customer_by_shipment = {n: n % 20 if n % 10 else n for n in range(20_000)}
    data_dir = write_tables(
        tmp_path,
        shipments=[
            make_shipment(n, customer=customer_id)
            for n, customer_id in customer_by_shipment.items()
        ],
        customers=map(customer, range(4000)),
        warehouses=[warehouse()],
    )
    as_if_huge.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    tables = read_tables(as_if_huge, data_dir, "shipments", "warehouses", "customers")
    exported_rows = []
    shuffled_count = count_shuffled_rows(
        as_if_huge,
        lambda: exported_rows.extend(
            collect_tuples(build_flat_export(*tables), "shipment_id", "customer_name")
        ),
    )
    assert 4000 < shuffled_count < 10_000
    assert sorted(exported_rows) == [
        (n, f"Shop {customer_id}")
        for n, customer_id in customer_by_shipment.items()
        if customer_id < 4000
    ]
