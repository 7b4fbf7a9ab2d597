"""Test loading, validating and reporting on CSV folders. Malformed lines are intentional."""

import csv
import gzip
import io
import random
import zlib
from datetime import date

import pytest

from epitally import Store, build_report
from epitally.errors import EmptySliceError
from epitally.functions.csv_text import has_broken_quoting, parse_integer, split_fields
from epitally.jobs import loading
from epitally.operators import intake
from epitally.schema import CASE_COLUMNS
from epitally.sources.deliveries import (
    from_numbered_lines,
    read_numbered_lines,
    read_folder,
)
from epitally.sources.tables import create_local_df
from tests.support import (
    assert_rows_equal,
    measured_stages,
    collect_tuples,
    rows,
    settings,
)

HEADER = "tahun,nama_kabupaten_kota,kelompok_umur,jenis_kelamin,jumlah_kasus"
SMALL_SPLIT_CONFIG = {
    "spark.sql.files.maxPartitionBytes": 200,
    "spark.sql.files.openCostInBytes": 1,
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def deliver(inbox, file_name, *lines, end="\n", encoding="utf-8"):
    (inbox / file_name).parent.mkdir(exist_ok=True)
    (inbox / file_name).write_bytes(end.join(lines).encode(encoding))


def collect_by_file_name(df):
    return {row[0].rsplit("/", 1)[1]: row[1:] for row in rows(df)}


def evaluate_column(spark, texts, column):
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return [value for (value,) in collect_tuples(df.select(column))]


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(0)
    records = [
        [
            "".join(rng.choices('a",\\ $1é', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(500)
    ] + [['"x,' * 30_000, ""]]
    buffer = io.StringIO()
    for record in records:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(record)
    lines = buffer.getvalue().splitlines()
    assert evaluate_column(spark, lines, split_fields("text")) == records
    assert not any(evaluate_column(spark, lines, has_broken_quoting("text")))


def test_broken_quoting_is_detected_without_raising(spark):
    lines = ['"open', 'a"b', '"a"b,c', 'a, "b"', '"a""', '"', 'a,"b" ']
    assert all(evaluate_column(spark, lines, has_broken_quoting("text")))
    assert all(evaluate_column(spark, lines, split_fields("text")))


def test_parse_integer_accepts_only_plain_in_range_integers(spark):
    valid = {" 7 ": 7, "007": 7, "+4": 4, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    invalid = [
        "",
        "-",
        "1,204",
        "3.0",
        "\t5",
        "5\n",
        "+ 4",
        "٣",
        "1e3",
        "2147483648",
        None,
    ]
    parsed = evaluate_column(spark, [*valid, *invalid], parse_integer("text", "int"))
    assert parsed == [*valid.values()] + [None] * len(invalid)


def test_each_file_is_parsed_with_its_own_header(
    spark, inbox, tmp_path, either_size, caplog
):
    deliver(
        inbox,
        "a.csv",
        HEADER + ",id",
        '2022,"A, B",14-May,L, 7 ,x',
        "",
        "x,",
        encoding="utf-8-sig",
    )
    reversed_header = ",".join(f'"{name}"' for name in HEADER.upper().split(",")[::-1])
    deliver(
        inbox, "below/b.csv", reversed_header, '3,"",04, C ,2021,surplus', end="\r\n"
    )
    deliver(inbox, "semicolons.csv", HEADER.replace(",", ";"), "2022;A;0-4;L;1")
    deliver(inbox, "twice.csv", HEADER + ",Tahun", "2022,A,0-4,L,1,2022")
    deliver(inbox, "late.csv", "", HEADER, "2022,A,0-4,L,1")
    deliver(inbox, "bare.csv", HEADER)

    store = loading.load_folder(spark, str(inbox), f"{tmp_path}/out")

    assert rows(store.read(loading.CASES_TABLE).select(*CASE_COLUMNS, "id")) == [
        (None, None, None, None, None, None),
        (2021, " C ", "0-4", None, 3, None),
        (2022, "A, B", "5-14", "L", 7, "x"),
    ]
    ledger = collect_by_file_name(store.read(loading.LEDGER_TABLE))
    loaded_files = [name for name, (status, _) in ledger.items() if status == "loaded"]
    assert loaded_files == ["a.csv", "bare.csv", "b.csv"]
    assert ledger["twice.csv"] == ("rejected", "repeated: tahun")
    assert all(
        name in caplog.text for name in ("semicolons.csv", "twice.csv", "late.csv")
    )


def test_only_first_line_is_dropped_when_file_spans_partitions(spark, inbox):
    lines = [HEADER if i in (0, 1, 9, 30) else f"2022,A,0-4,L,{i}" for i in range(60)]
    deliver(inbox, "long.csv", *lines)
    deliver(inbox, "short.csv", HEADER, "")
    with settings(spark, SMALL_SPLIT_CONFIG):
        loaded_rows = rows(
            intake.parse_case_rows(read_folder(spark, str(inbox))).select("cases")
        )
        numbered_df = read_numbered_lines(spark, str(inbox)).filter(
            "file_id LIKE '%long.csv'"
        )
    assert_rows_equal(
        loaded_rows,
        [(None if line == HEADER else i,) for i, line in enumerate(lines) if i],
    )
    assert rows(numbered_df.drop("file_id")) == list(enumerate(lines, 1))


def test_split_size_can_change_after_header_detection(spark, inbox):
    deliver(inbox, "a.csv", *[HEADER, "2022,A,0-4,L,1"] * 20)
    with settings(spark, SMALL_SPLIT_CONFIG):
        split_deliveries = read_folder(spark, str(inbox))
    unsplit_deliveries = read_folder(spark, str(inbox))
    assert split_deliveries.lines.count() == 39
    with settings(spark, SMALL_SPLIT_CONFIG):
        assert unsplit_deliveries.lines.count() == 39


def test_extra_columns_are_kept_under_distinct_names(spark, inbox, tmp_path):
    deliver(inbox, "a.csv", HEADER + ",Year,n.b `x`,ID,id,", "2022,A,0-4,L,1,a,b,c,d,e")
    stored_df = loading.load_folder(spark, str(inbox), f"{tmp_path}/out").read(
        loading.CASES_TABLE
    )
    extra_columns = stored_df.drop("file_id", *CASE_COLUMNS).first().asDict()
    assert extra_columns == {
        "year_c6": "a",
        "n.b `x`": "b",
        "id": "c",
        "id_c9": "d",
        "_c10": "e",
    }


def test_all_extra_columns_are_kept_regardless_of_batch_size(spark, inbox, tmp_path):
    for name in "ab":
        extra_columns = [f"{name}{i}" for i in range(60)]
        deliver(
            inbox,
            name,
            ",".join([HEADER, *extra_columns]),
            ",".join(["2022,A,0-4,L,1", *extra_columns]),
        )
    per_file_df, batched_df = (
        loading.load_new_files(spark, str(inbox), f"{tmp_path}/{n}", n).read_all(
            loading.CASES_TABLE
        )
        for n in (1, 10)
    )
    assert (
        sorted(per_file_df.dtypes) == sorted(batched_df.dtypes)
        and len(batched_df.columns) == 126
    )
    assert rows(per_file_df.select(batched_df.columns)) == rows(batched_df)


def test_bare_carriage_return_is_not_a_line_separator(spark, inbox):
    deliver(inbox, "a.csv", HEADER, '2022,"A\rB",0-4,L,1', "", end="\r\n")
    loaded_df = intake.parse_case_rows(read_folder(spark, str(inbox)))
    assert rows(loaded_df.select("region", "cases")) == [("A\rB", 1)]


def test_reads_compressed_files_and_very_long_headers(spark, inbox):
    content = f"{'x' * 10_000},{HEADER}\n,2022,A,0-4,L,1\n".encode()
    for extension, compress in {
        "csv": bytes,
        "gz": gzip.compress,
        "deflate": zlib.compress,
    }.items():
        (inbox / f"a.{extension}").write_bytes(compress(content))
    assert (
        rows(intake.parse_case_rows(read_folder(spark, str(inbox))).select("cases"))
        == [(1,)] * 3
    )


@pytest.mark.parametrize("load", [loading.load_folder, loading.load_new_files])
def test_input_file_is_scanned_once(spark, inbox, tmp_path, load):
    deliver(inbox, "a b%.csv", HEADER, *["2022,A,0-4,L,1"] * 10_000)
    with measured_stages(spark) as stages:
        load(spark, str(inbox), f"{tmp_path}/out")
    assert 10_000 < sum(stage.inputRecords() for stage in stages) < 10_100


def test_missing_input_raises_file_not_found(spark, inbox, tmp_path):
    for input_dir in (inbox, tmp_path / "nowhere"):
        with pytest.raises(FileNotFoundError, match="Input not found"):
            loading.load_folder(spark, str(input_dir), f"{tmp_path}/out")
        with pytest.raises(FileNotFoundError, match="Input not found"):
            build_report(spark, str(input_dir), f"{tmp_path}/out")


def test_each_file_is_loaded_exactly_once_across_interrupted_runs(
    spark, inbox, tmp_path
):
    store_root, seen_commits = f"{tmp_path}/out", []

    def interrupt_on_second_commit(commit):
        seen_commits.append(commit)
        if len(seen_commits) == 2:
            raise KeyboardInterrupt

    deliver(inbox, "a.csv", HEADER, "2022,A,0-4,L,1", "2022,A,0-4,L,1")
    deliver(inbox, "b [1]{2}* 50%.csv", HEADER + ",note", "2021,A,0-4,L,5,hello")
    with pytest.raises(KeyboardInterrupt):
        loading.load_new_files(
            spark, str(inbox), store_root, 1, interrupt_on_second_commit
        )
    assert Store(spark, store_root).read_all(loading.LEDGER_TABLE).count() == 1

    deliver(inbox, "c.csv", "no header", "2022,A,0-4,L,9")
    deliver(inbox, "only a byte order mark.csv", encoding="utf-8-sig")
    store = loading.load_new_files(spark, str(inbox), store_root)
    totals_df = loading.ledger_with_totals(store).select(
        "status", "n_rows", "total_cases"
    )
    assert rows(totals_df) == [
        ("loaded", 1, 5),
        ("loaded", 2, 2),
        *[("rejected", 0, 0)] * 2,
    ]
    assert rows(store.read_all(loading.CASES_TABLE).select("note")) == [
        (None,),
        (None,),
        ("hello",),
    ]

    ledger_before = rows(loading.ledger_with_totals(store))
    loading.compact_cases(store)
    assert len(store.live_commits()) == 1
    assert rows(loading.ledger_with_totals(store)) == ledger_before

    paths_before = sorted(tmp_path.rglob("*"))
    loading.load_new_files(spark, str(inbox), store_root)
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_every_line_is_accepted_or_quarantined(spark, inbox, tmp_path):
    reason_by_line = {
        '2022,"A,0-4': "bad_quoting",
        "x,A,0-4,L": "field_count",
        ",A,0-4,L,x": "bad_year",
        "2022,,0-4,L,-1": "bad_cases",
        '2022," ",0-4,L,1': "no_region",
    }
    deliver(
        inbox, "a.csv", HEADER, *reason_by_line, "", '2022,A,04,L,""', "2022,A,,,-0"
    )
    deliveries = from_numbered_lines(read_numbered_lines(spark, str(inbox)))
    accepted_df, quarantined_df = loading.quarantine_lines(
        deliveries, f"{tmp_path}/out"
    )
    assert rows(quarantined_df.drop("file_id")) == [
        (line_no, reason_by_line[line], line)
        for line_no, line in enumerate(reason_by_line, 2)
    ]
    assert rows(accepted_df.drop("file_id")) == [
        (8, 2022, "A", "0-4", "L", None),
        (9, 2022, "A", None, None, 0),
    ]


@pytest.fixture
def five_regions(inbox):
    lines = [f"2022,{region},14-May,L,{i},orang" for i, region in enumerate("ABCDE", 1)]
    deliver(
        inbox,
        "a.csv",
        HEADER + ",satuan",
        *lines,
        "2021,A,0-4,P,5,orang",
        "2022,,0-4,P,9,orang",
    )
    return str(inbox)


def test_report_defaults_to_latest_year_and_all_regions(spark, five_regions, tmp_path):
    report = build_report(spark, five_regions, f"{tmp_path}/out", fmt="json")
    assert (report.year, rows(report.caption)) == (2022, [(5, "All regions")])
    assert spark.read.json(report.extract).count() == 5


def test_empty_selection_raises_after_writing_choices(spark, five_regions, tmp_path):
    with pytest.raises(EmptySliceError):
        build_report(spark, five_regions, f"{tmp_path}/out", 2021, ["B"])
    assert {path.name for path in (tmp_path / "out").iterdir()} == {"clean", "choices"}
