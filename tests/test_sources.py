"""Tests for published outputs, keyed tables, CSV I/O and scratch directories."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from freightloom.schemas import CUSTOMERS
from freightloom.sources import keyed
from freightloom.sources.csv_files import publish_csv_at, read_csv, write_csv
from freightloom.sources.csv_lines import read_file_lines
from freightloom.sources.keyed import KeyedTable
from freightloom.sources.outputs import Output
from freightloom.sources.parallel import run_in_parallel
from freightloom.sources.scratch import create_scratch_folder, short_lived_scratch
from tests.builders import customer, make_dataframe, collect_tuples


def test_writes_become_visible_atomically_on_publish(spark, tmp_path):
    writer = Output(spark, str(tmp_path))
    writer.replace("a", spark.range(1))
    writer.publish()
    snapshot_reader = Output(spark, str(tmp_path))

    writer.replace_all({"a": spark.range(2), "b": spark.range(3)})
    pre_publish_reader = Output(spark, str(tmp_path))
    assert pre_publish_reader.read("a").count() == 1 and "b" not in pre_publish_reader

    writer.publish()
    assert [Output(spark, str(tmp_path)).read(name).count() for name in "ab"] == [2, 3]
    assert snapshot_reader.read("a").count() == 1
    assert writer.unused_folders() == list(snapshot_reader.folders("a").values())


def test_draft_is_hidden_from_readers_and_excluded_from_cleanup(spark, tmp_path):
    writer = Output(spark, str(tmp_path))
    writer.replace("a", spark.range(1))
    writer.publish()
    writer.replace("a", spark.range(2))
    writer.save_draft("monday")

    restarted_writer = Output(spark, str(tmp_path))
    assert (
        restarted_writer.read("a").count() == 1
        and restarted_writer.unused_folders() == []
    )
    assert restarted_writer.resume_draft("monday")
    restarted_writer.publish()
    assert Output(spark, str(tmp_path)).read("a").count() == 2
    assert not Output(spark, str(tmp_path)).resume_draft("monday")


def test_concurrent_writer_cannot_overwrite_published_version(spark, tmp_path):
    first_writer = Output(spark, str(tmp_path))
    second_writer = Output(spark, str(tmp_path))
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()


def test_output_loads_latest_version(spark, tmp_path):
    writer = Output(spark, str(tmp_path))
    for version in range(1, 20):
        writer.notes["number"] = version
        writer.publish()
        assert Output(spark, str(tmp_path)).notes == {"number": version}


@pytest.mark.parametrize("rows_per_part", [2, 1000], ids=["many parts", "one part"])
def test_keyed_table_applies_upserts_and_deletes(
    spark, tmp_path, monkeypatch, rows_per_part
):
    monkeypatch.setattr(keyed, "ROWS_PER_PART", rows_per_part)
    keys = [-(2**63), *range(-2, 8), 2**63 - 1]
    output, rng, expected = Output(spark, str(tmp_path)), Random(0), {}
    table = KeyedTable(output, "names", ["customer_id"])
    for step in range(7):
        changes = {key: rng.choice([f"v{step}", "gone"]) for key in rng.sample(keys, 5)}
        changes_df = make_dataframe(
            spark, "customers", [customer(*change) for change in changes.items()]
        )
        table.upsert(
            changes_df.withColumn("is_removed", col("customer_name") == "gone")
        )
        expected = {
            key: name for key, name in (expected | changes).items() if name != "gone"
        }
    assert sorted(
        collect_tuples(table.read(), "customer_id", "customer_name")
    ) == sorted(expected.items())
    assert (len(output.folders("names")) > 1) == (rows_per_part == 2)


def test_upsert_reads_and_rewrites_only_affected_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "ROWS_PER_PART", 100)
    table = KeyedTable(Output(spark, str(tmp_path)), "numbers", ["id"])
    table.upsert(spark.range(1000).withColumn("value", lit("old")))
    original_files = set(table.read().inputFiles())
    update_df = spark.range(500, 501)
    scanned_files = set(table.read(for_keys_of=update_df).inputFiles())
    table.upsert(update_df.withColumn("value", lit("new")))
    assert len(original_files) > 5 and len(scanned_files) == 1
    assert original_files - set(table.read().inputFiles()) == scanned_files
    assert sorted(collect_tuples(table.read().groupBy("value").count())) == [
        ("new", 1),
        ("old", 999),
    ]


def test_publish_csv_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        publish_csv_at(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Synthetic names that cover CSV writer and reader edge cases.
    names = [
        "",
        " ",
        " a ",
        '"',
        '""',
        '\\"',
        "a\\",
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "null",
    ]
    names += ["\0", "a\0b", "\t", "\ufeffa", "e\u0301", "📦", "\u2028", "x" * 100_000]
    rows = [
        customer(customer_id, name, region=name)
        for customer_id, name in enumerate(names)
    ]
    expected_df = make_dataframe(
        spark, "customers", [*rows, dict.fromkeys(CUSTOMERS.columns)]
    )
    write_csv(expected_df, str(tmp_path / "names"))
    actual_df = read_csv(spark, CUSTOMERS.schema, str(tmp_path / "names"))
    assert sorted(collect_tuples(actual_df), key=repr) == sorted(
        collect_tuples(expected_df), key=repr
    )


def test_line_numbers_are_correct_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    files = {
        "a.csv": [f"a{n}" * (n % 7) for n in range(999)],
        "b.csv": ["b1", "", "b3"],
    }
    (tmp_path / "a.csv").write_bytes("\n".join(files["a.csv"]).encode())
    (tmp_path / "b.csv").write_bytes(
        "\r\n".join([*files["b.csv"], ""]).encode("utf-8-sig")
    )
    rows = collect_tuples(read_file_lines(session, str(tmp_path)))
    assert sorted((Path(path).name, line_no, line) for path, line_no, line in rows) == [
        (name, line_no, line)
        for name in files
        for line_no, line in enumerate(files[name], start=1)
    ]


def test_scratch_uses_checkpoint_dir_and_removes_only_scoped_folders(spark):
    persistent_dir = Path(create_scratch_folder(spark, "lasting"))
    with short_lived_scratch(spark):
        [scoped_dir] = run_in_parallel(
            spark, lambda: Path(create_scratch_folder(spark, "brief"))
        )
        assert scoped_dir.exists()
    assert persistent_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert persistent_dir.exists() and not scoped_dir.exists()


def test_scratch_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "anything"
        )
