import os
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from foliocut import session
from foliocut.operators.groups import get_latest_rows
from foliocut.pdf.document import Document
from foliocut.sources import blobs, folders, store
from foliocut.sources.folders import list_folder
from foliocut.sources.store import FileStore
from foliocut.sources.tables import AppendTable, UpsertTable
from tests.support import pdfs
from tests.support.expected import (
    assert_rows_equal,
    read_files_recursively,
    collect_rows,
)
from tests.support.odd_dataset import START_TIME, make_stored_file, write_table


def test_listing_preserves_names_and_skips_hidden_and_empty_files(spark, tmp_path):
    root = tmp_path / ".in [1]" / "in {a}"
    visible_names = [
        "a.txt",
        "x.pdf/p+l%20us [b] #1.pdf",
        "year=2025/Verträge/報告書:📄.pdf",
    ]
    for name in [*visible_names, ".a.pdf", "_b/a.pdf", "_k=v/a.pdf", "empty.pdf"]:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(b"" if name == "empty.pdf" else b"abc")
        os.utime(root / name, (START_TIME.timestamp(),) * 2)
    assert_rows_equal(
        list_folder(spark, str(root)),
        [
            dict(path=f"file:{root}/{name}", length=3, modification_time=START_TIME)
            for name in visible_names
        ],
    )


def test_listing_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_folder(spark, f"{tmp_path}/absent")


def test_walk_resumes_in_later_passes_after_timeout(spark, tmp_path, monkeypatch):
    names = [f"flat/{n}.pdf" for n in range(1500)] + [
        f"{'d/' * (n % 30)}{n}.pdf" for n in range(300)
    ]
    for name in names:
        blobs.write_file(f"{tmp_path}/in/{name}", [b"abc"])
    monkeypatch.setattr(folders, "_FIRST_PASS_SECONDS", 0.004)
    listing_df = folders.walk(spark, f"{tmp_path}/in", f"{tmp_path}/work").select(
        "path", "length"
    )
    assert_rows_equal(
        listing_df,
        [dict(path=f"file:{tmp_path}/in/{name}", length=3) for name in names],
    )
    assert len(os.listdir(tmp_path / "work")) > 1


def test_reads_stored_contents_by_listed_location_in_any_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "_DECODED_ROWS", 5)
    rng = random.Random(0)
    folder = tmp_path / "st%20re [a]"
    files = [make_stored_file(f"{n}.pdf", rng.randbytes(n)) for n in range(300)]
    for part in range(3):
        write_table(folder / f"part {part}.parquet", "source_files", files[part::3])
    contents = {file["path"]: file["content"] for file in files}
    listing = collect_rows(FileStore(spark, str(folder)).listing())
    locations = {row["path"]: row["stored_at"] for row in listing}
    for requested_paths in (
        [*locations],
        [*locations][::40],
        rng.choices([*locations, *["absent"] * 50], k=200),
    ):
        actual = store.read_stored_contents(
            [locations.get(path) for path in requested_paths]
        )
        assert list(actual) == [contents.get(path) for path in requested_paths]


def test_block_reader_behaves_like_bytes(monkeypatch):
    monkeypatch.setattr(blobs, "BLOCK_BYTES", 16)
    rng = random.Random(0)
    data = bytes(rng.choices(b"abc", k=200))
    reader = blobs.BlockReader(pa.BufferReader(data))
    for _ in range(2000):
        start = rng.randrange(210)
        needle = bytes(rng.choices(b"abc", k=5))
        stop = start + rng.randrange(-2, 40)
        assert reader[start:stop] == data[start:stop]
        assert reader.find(needle, start) == data.find(needle, start)
        assert reader.rfind(needle) == data.rfind(needle)


def test_page_count_reads_small_fraction_of_large_file():
    class CountingFile:
        fetched = 0

        def size(self):
            return len(data)

        def read_at(self, count, offset):
            self.fetched += count
            return data[offset : offset + count]

    data = pdfs.assemble_pdf(pdfs.make_objects(20) | {5: pdfs.stream(bytes(2**26))})
    file = CountingFile()
    assert Document(blobs.BlockReader(file)).page_count == 20
    assert file.fetched < len(data) / 50


def test_interrupted_write_preserves_existing_file_and_leaves_no_temp_files(tmp_path):
    def failing_chunks():
        yield b"half"
        raise OSError("the disk is full")

    blobs.write_file(f"file:{tmp_path}/a/b.pdf", [b"old"])
    with pytest.raises(OSError, match="full"):
        blobs.write_file(f"{tmp_path}/a/b.pdf", failing_chunks())
    assert read_files_recursively(tmp_path) == {"/a/b.pdf": b"old"}


def test_files_round_trip_on_non_local_filesystem():
    location = "mock:///bucket/a b/p+l%20us #1.pdf"
    blobs.write_file(location, [b"a", b"b"])
    with blobs.open_bytes(location) as data:
        assert data == b"ab"
    assert [entry[1:] for entry in blobs.entries("mock:///bucket")] == [
        ("mock:///bucket/a b", None)
    ]
    for listed_location in ("mock:///bucket/a b", location):
        assert [entry[1:] for entry in blobs.entries(listed_location)] == [
            (location, 2)
        ]
    assert not list(blobs.entries("mock:///bucket/absent"))


@pytest.mark.parametrize(
    "location", ["/a b/%20.pdf", "file:/a b/%20.pdf", "file:///a b/%20.pdf"]
)
def test_local_path_and_file_uris_resolve_to_same_path(location):
    assert blobs.resolve_location(location)[1] == "/a b/%20.pdf"


@pytest.mark.parametrize("location", ["elsewhere:/a.pdf", "Other-FS://host/a.pdf"])
def test_unknown_scheme_is_not_treated_as_local_path(location, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    with pytest.raises(OSError):
        blobs.write_file(location, [b"a"])


def test_append_is_idempotent_per_commit(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/t [1]", "id bigint")
    assert table.read().count() == 0
    for commit in ("a", "a", "007"):
        table.append(spark.range(2), commit)
    assert_rows_equal(
        table.read_with_commits(),
        [dict(id=n, commit=c) for n in (0, 1) for c in ("a", "007")],
    )


def test_uncommitted_rows_are_not_visible(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    name = session.generate_unique_name("rows")
    table.register(name)

    def abort_commit():
        assert table.read().count() == spark.read.table(name).count() == 0
        raise RuntimeError("vetoed")

    with pytest.raises(RuntimeError, match="vetoed"):
        table.append(spark.range(5), "a", abort_commit)
    table.append(spark.range(3), "a")
    assert table.read().count() == 3


def test_register_rejects_name_used_by_another_table(spark, tmp_path):
    name = session.generate_unique_name("rows")
    for _ in range(2):
        AppendTable(spark, f"{tmp_path}/first 100%", "id bigint").register(name)
    with pytest.raises(ValueError, match="taken"):
        AppendTable(spark, f"{tmp_path}/second", "id bigint").register(name)


def test_upserts_merge_across_generations_and_preserve_earlier_snapshots(
    spark, tmp_path
):
    def deduplicate(df):
        return get_latest_rows(df, ["id"], ["commit"])

    table = UpsertTable(
        spark, str(tmp_path), "id bigint, step int", deduplicate, fold_after=2
    )
    state, snapshots = {}, []
    for step in range(5):
        changes_df = spark.range(step, step + 3).withColumn("step", lit(step))
        assert table.upsert(changes_df, f"batch-{step}")
        assert not table.upsert(changes_df, f"batch-{step}")
        state |= dict.fromkeys(range(step, step + 3), step)
        snapshots.append(
            (table.read(), [dict(id=key, step=value) for key, value in state.items()])
        )
    for snapshot_df, expected in snapshots:
        assert_rows_equal(snapshot_df, expected)


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    folder = session.create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in folder


def test_materialize_never_overwrites(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        session.materialize(spark.range(1), str(tmp_path))
    assert read_files_recursively(tmp_path) == {"/precious.txt": b"keep"}


def test_default_settings_respect_explicit_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    original_conf = spark.conf.getAll
    with session.default_settings(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.getAll == original_conf
