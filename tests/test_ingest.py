"""Tests for reading, validating and compacting archive files. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter
from datetime import date

import pytest

from obsflow.errors import ConfigurationError
from obsflow.operators.readings import BY_STATION
from obsflow.plans.ingest import run_compaction, run_ingest
from obsflow.queries import inputs
from obsflow.sources import archive, files
from obsflow.sources.archive import read_lines, unpack_lines
from obsflow.sources.tables import LINE_SCHEMA
from tests.support import (
    HEADER,
    make_arrow_table,
    assert_rows,
    make_line,
    station,
    write_data_folder,
    write_files,
)

STATION_ID = station(1)
OLD = make_line(STATION_ID, date(1950, 1, 2), -5, q_flag="I")
NEW = f"{STATION_ID},20200101,PRCP,7"


def test_read_lines_includes_source_file_name(spark, tmp_path):
    names = ["plain.csv", "with space+plus.csv", "100%.csv", "%41.csv"]
    write_files(tmp_path, dict.fromkeys(names, "a\r\n\nb"))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"a\n\nb\n"))
    expected = [
        (name, line) for name in [*names, "packed.csv.gz"] for line in ("a", "", "b")
    ]
    assert_rows(read_lines(spark, str(tmp_path)), expected)


def test_unpack_lines_round_trips(spark, tmp_path):
    names = ("1950.csv", "a/b:c*.csv", "_hidden", "%41 +.csv")
    records = [(name, line) for name in names for line in ("", "", ' "x", ', OLD)]
    pattern = unpack_lines(
        spark.createDataFrame(make_arrow_table(records, LINE_SCHEMA)),
        f"{tmp_path}/files",
    )
    assert_rows(read_lines(spark, pattern), records)


@pytest.mark.parametrize("mounted", [True, False])
def test_unpack_lines_round_trips_on_any_storage_and_writes_flat_files_when_mounted(
    spark, tmp_path, mounted
):
    names = ("1950.csv", "plain.csv.gz", "a=b é.csv", "..", "x._COPYING_", "%2Ecsv")
    records = [(name, line) for line in ("", OLD, "é", OLD) for name in names]
    with pytest.MonkeyPatch.context() as patch:
        if not mounted:
            patch.setattr(files, "mounted_path", lambda *_: None)
        pattern = unpack_lines(
            spark.createDataFrame(make_arrow_table(records, LINE_SCHEMA)),
            f"file://{tmp_path}/a b",
        )
    assert_rows(read_lines(spark, pattern), records)
    assert [path.is_file() for path in tmp_path.rglob("*file_name=*")] == [
        mounted
    ] * len(names)


def test_unpack_lines_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    empty_df = spark.createDataFrame(make_arrow_table([], LINE_SCHEMA))
    assert read_lines(spark, unpack_lines(empty_df, f"{tmp_path}/files")).isEmpty()
    with pytest.raises(FileExistsError):
        unpack_lines(empty_df, f"{tmp_path}/files")


def test_thousands_of_station_files_are_read_as_separate_files(spark, tmp_path):
    records = [
        (f"{station(number)}.csv", make_line(station(number), date(1950, 1, 2), number))
        for number in range(2_050)
    ]
    with inputs.archive_files(
        spark, write_data_folder(tmp_path, station_lines=records), BY_STATION
    ) as pattern:
        restored_df = read_lines(spark, pattern)
        assert len(restored_df.inputFiles()) == len(records)
        assert_rows(restored_df, records)


@pytest.mark.parametrize("job", [run_compaction, run_ingest])
@pytest.mark.parametrize(
    ("source", "output"),
    [
        ("arch", "arch/compacted"),
        ("arch/by_year/1950.csv", "arch"),
        ("arch/*/*.csv", "arch/by_year"),
        ("arch/*", "arch/new/deeper"),
        ("{other,arch/by_year}/*.csv", "arch/by_[y]ear/../by_year"),
        ("link/by_year", "arch"),
    ],
)
def test_output_overlapping_input_is_rejected_before_writing(
    spark, tmp_path, job, source, output
):
    write_files(tmp_path, {"arch/by_year/1950.csv": OLD})
    (tmp_path / "link").symlink_to(tmp_path / "arch")
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(ConfigurationError):
        job(spark, f"{tmp_path}/{source}", f"{tmp_path}/{output}")
    assert set(tmp_path.rglob("*")) == paths_before


def test_output_next_to_input_files_can_be_overwritten(spark, tmp_path):
    write_files(tmp_path, {"1950.csv": OLD})
    for _ in range(2):
        assert_rows(
            run_compaction(spark, f"{tmp_path}/*.csv", f"{tmp_path}/out").select(
                "line_count"
            ),
            [(1,)],
        )


@pytest.mark.parametrize("regroup", [False, True])
def test_ingest_stores_or_quarantines_every_line(spark, tmp_path, regroup):
    write_files(
        tmp_path,
        {
            "in/1950.csv": "\n".join([HEADER, OLD, OLD, NEW]),
            "in/2020.csv": "\nnonsense",
        },
    )
    result = run_ingest(
        spark, f"{tmp_path}/in/*.csv", f"{tmp_path}/out", regroup=regroup
    )
    old_row = (STATION_ID, date(1950, 1, 2), "TMAX", -5, None, "I", "S", None, 1950)
    assert_rows(
        result.observations,
        [
            old_row,
            old_row,
            (STATION_ID, date(2020, 1, 1), "PRCP", 7, None, None, None, None, 2020),
        ],
    )
    rejected = [
        ("1950.csv", HEADER, "header"),
        ("2020.csv", "", "blank"),
        ("2020.csv", "nonsense", "too_short"),
    ]
    assert_rows(result.quarantine, rejected)
    assert {path.name for path in (tmp_path / "out/output=observations").iterdir()} == {
        "year=1950",
        "year=2020",
    }


def test_second_ingest_overwrites_both_outputs(spark, tmp_path):
    write_files(tmp_path, {"first.csv": f"{OLD}\nnonsense", "second.csv": NEW})
    run_ingest(spark, f"{tmp_path}/first.csv", f"{tmp_path}/out")
    result = run_ingest(spark, f"{tmp_path}/second.csv", f"{tmp_path}/out")
    assert_rows(result.observations.select("year"), [(2020,)])
    assert result.quarantine.isEmpty()


def test_compaction_keeps_every_data_line_unchanged(spark, tmp_path):
    lines_by_label = {
        "1950": [OLD, OLD, ' "a" ,1950-01,ø '],
        "0099": [",0099"],
        "unknown": ["x", "ID,99,TMAX"],
    }
    lines = [line for group in lines_by_label.values() for line in group]
    write_files(
        tmp_path,
        {
            f"in/{index}.csv": f"{HEADER}\n{line}\n\n"
            for index, line in enumerate(lines)
        },
    )
    write_files(tmp_path, {"out/year_label=1800/stale.txt": "old"})

    summary_df = run_compaction(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    written = {
        path.parent.name: sorted(path.read_text().splitlines())
        for path in tmp_path.glob("out/*/*.txt")
    }
    assert written == {
        f"year_label={label}": sorted(group) for label, group in lines_by_label.items()
    }
    assert_rows(
        summary_df.drop("characters"),
        [("1950", 3, 2), ("0099", 1, 1), ("unknown", 2, 2)],
    )


def test_unpack_lines_disables_arrow_batch_byte_limit_and_preserves_lines(
    spark, tmp_path, monkeypatch
):
    byte_limits = []
    write_mounted = archive._write_mounted

    def write_mounted_spy(*args):
        byte_limits.append(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch"))
        write_mounted(*args)

    monkeypatch.setattr(archive, "_write_mounted", write_mounted_spy)
    records = [
        (f"{number % 3}.csv", (str(number), "", None, "é")[number % 4])
        for number in range(40_000)
    ]
    pattern = unpack_lines(
        spark.createDataFrame(make_arrow_table(records, LINE_SCHEMA)).coalesce(1),
        f"{tmp_path}/files",
    )
    assert Counter(read_lines(spark, pattern).collect()) == Counter(
        (name, line or "") for name, line in records
    )
    assert byte_limits == [str(2**31 - 1)]
