"""Test that the full case table export is compressed and lossless."""

import gzip

from epitally.plans import exports, inputs
from tests.support import make_raw_df, rows, write_parquet


def test_gzip_json_export_is_lossless_and_smaller_than_uncompressed(spark, tmp_path):
    records = [{"note": note} for note in ("≥50\n", "", None)] * 300
    write_parquet(
        make_raw_df(spark, "case_reports", records), tmp_path / "case_reports.parquet"
    )
    round_trip_df = exports.json_export(spark, str(tmp_path), f"{tmp_path}/packed")
    assert rows(round_trip_df) == rows(inputs.load_full_reports(spark, str(tmp_path)))
    (compressed_file,) = (tmp_path / "packed").glob("part-*.json.gz")

    exports.json_export(spark, str(tmp_path), f"{tmp_path}/plain", gzip=False)
    (uncompressed_file,) = (tmp_path / "plain").glob("part-*.json")
    assert (
        gzip.decompress(compressed_file.read_bytes()) == uncompressed_file.read_bytes()
    )
    assert compressed_file.stat().st_size < uncompressed_file.stat().st_size / 5
