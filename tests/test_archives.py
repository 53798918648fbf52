"""Tests for reading archives and documents from directories. The files are synthetic; some are deliberately corrupt."""

import hashlib
import os
import random
import zipfile

import pytest
from scorebook.cricket.landing import (
    land_files,
    read_landed_chunks,
    checksum_landed_files,
    write_inventory,
)
from scorebook.sources import archives
from scorebook.sources.store import Store
from tests.support.compare import assert_rows, collect_rows
from tests.support.documents import make_zip_bytes

RNG = random.Random(2)
ARCHIVE_MEMBERS = {f"in/{i}.json": RNG.randbytes(500) for i in range(40)} | {
    "10.JSON": b"",
    "é.json": b"\xff",
}


@pytest.fixture
def folder(tmp_path):
    entries = [("é.json", b"shadowed"), ("notes.txt", b"x"), *ARCHIVE_MEMBERS.items()]
    valid_zip = make_zip_bytes(entries, zipfile.ZIP_STORED)
    contents = {
        "Test é/whole.ZIP": valid_zip,
        "flipped/a.zip": valid_zip.replace(
            ARCHIVE_MEMBERS["in/39.json"], ARCHIVE_MEMBERS["in/0.json"]
        ),
        "cut/a.zip": valid_zip[:-10],
        "page/a.zip": b"<html>Busy</html>",
        "empty/a.zip": b"",
        "bare/a.zip": make_zip_bytes([]),
        "bare/other.txt": b"no archive",
    }
    for name, content in contents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    return str(tmp_path / "in")


@pytest.mark.parametrize(
    "split_bytes", [archives.SPLIT_BYTES, 3000], ids=["whole", "in parts"]
)
@pytest.mark.parametrize("sample_size", [None, 3])
def test_archive_extraction_is_atomic(spark, folder, split_bytes, sample_size):
    unpacked = archives.unpack_archive_folder(spark, folder, sample_size, split_bytes)
    expected = [
        {"member": name, "content": data}
        for name, data in sorted(ARCHIVE_MEMBERS.items())[:sample_size]
    ]
    assert_rows(archives.members(unpacked).select("member", "content"), expected)
    outcomes = {
        row.match_format: row.error is None
        for row in archives.get_archive_outcomes(unpacked).collect()
    }
    assert outcomes == {
        "Test é": True,
        "bare": True,
        "cut": False,
        "empty": False,
        "flipped": False,
        "page": False,
    }
    assert archives.get_archive_outcomes(unpacked).count() == len(outcomes)


def test_inventory_reports_unreadable_archives(spark, folder, tmp_path):
    inventory_df = write_inventory(
        archives.unpack_archive_folder(spark, folder), f"{tmp_path}/out"
    )
    assert_rows(
        inventory_df.select("member", "n_bytes"),
        [{"member": k, "n_bytes": len(v)} for k, v in ARCHIVE_MEMBERS.items()],
    )
    assert spark.read.parquet(f"{tmp_path}/out/unreadable_archives").count() == 4


def test_corrupt_archives_do_not_fail_job(spark, tmp_path):
    rng = random.Random(4)
    compression_methods = [
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ]
    for i in range(600):
        content = bytearray(
            make_zip_bytes(
                [("1.json", b"{}"), ("2.json", b"[]" * 40)],
                rng.choice(compression_methods),
            )
        )
        for _ in range(rng.randint(1, 3)):
            content[rng.randrange(len(content))] = rng.choice(
                [0, 1, 12, 14, 255, rng.randrange(256)]
            )
        (tmp_path / f"{i}.zip").write_bytes(content)
    outcomes = collect_rows(
        archives.get_archive_outcomes(
            archives.unpack_archive_folder(spark, str(tmp_path))
        )
    )
    assert len(outcomes) == 600
    assert 100 < sum(row["error"] is not None for row in outcomes) < 600


@pytest.mark.parametrize(
    "split_bytes", [archives.SPLIT_BYTES, 100], ids=["whole", "in parts"]
)
def test_oversized_member_is_chunked_and_round_trips(spark, tmp_path, split_bytes):
    store, latest_contents = Store(spark, f"{tmp_path}/raw"), {}
    downloads = [
        {"a.json": 10, "b.json": 9000, "c.json": 1001},
        {"a.json": 12_000, "b.json": 1000, "d.json": 0},
    ]
    for day, sizes in enumerate(downloads):
        members = {name: RNG.randbytes(size) for name, size in sizes.items()}
        (tmp_path / f"{day}.zip").write_bytes(make_zip_bytes(members.items()))
        os.utime(tmp_path / f"{day}.zip", (0, 86_400 * (day + 1)))
        unpacked = archives.unpack_archive_folder(
            spark, str(tmp_path), None, split_bytes, max_content_bytes=1000
        )
        land_files(store, unpacked)
        latest_contents |= members

    chunks = read_landed_chunks(store).orderBy("chunk_no").collect()
    assert max(len(row.content) for row in chunks) == 1000
    assert {
        name: b"".join(row.content for row in chunks if row.file_name == name)
        for name in latest_contents
    } == latest_contents
    checksums_df = checksum_landed_files(store).select("file_name", "n_bytes", "sha256")
    expected = [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in latest_contents.items()
    ]
    assert sorted(checksums_df.collect()) == expected
