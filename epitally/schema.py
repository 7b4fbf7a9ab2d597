"""Column names, canonical labels and normalization rules for the case table."""

from collections.abc import Sequence

LabelRules = Sequence[tuple[str, str]]

# Maps the source column names delivered by health offices to the names used after loading.
SOURCE_COLUMN_MAPPING = {
    "tahun": "year",
    "nama_kabupaten_kota": "region",
    "kelompok_umur": "age_band",
    "jenis_kelamin": "sex",
    "jumlah_kasus": "cases",
}

CASE_TYPES = {
    "year": "int",
    "region": "string",
    "age_band": "string",
    "sex": "string",
    "cases": "bigint",
}
CASE_COLUMNS = tuple(CASE_TYPES)
DIMENSIONS = ("year", "region", "age_band", "sex")

# Age normalization rules as (regex, canonical label); the first regex that matches anywhere wins.
# "â‰¥" is "≥" decoded as Windows-1252, and "14-May" is "5-14" converted to a date by a spreadsheet.
AGE_RULES: LabelRules = (
    (">=50|≥50|â‰¥50", "≥50"),
    ("0.?4", "0-4"),
    ("5.?14|14-May", "5-14"),
    ("15.?19", "15-19"),
    ("20.?24", "20-24"),
    ("25.?49", "25-49"),
)

# Canonical labels: age bands in ascending order, working-age bands, and sexes (male, female).
AGE_ORDER = ("0-4", "5-14", "15-19", "20-24", "25-49", "≥50")
WORKING_AGE_BANDS = ("15-19", "20-24", "25-49")
SEXES = ("LAKI-LAKI", "PEREMPUAN")

# Placeholder province for region names that are not in the region register.
UNMATCHED = "UNMATCHED"

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
