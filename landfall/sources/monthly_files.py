"""Discovery of monthly arrivals files, or part-file directories, prefixed like `i94_apr16_sub`.

The suffix after that stem determines how a file is handled:

- no suffix, or one ending in the source format's extension, optionally compressed (`.parquet`,
  `.snappy.parquet`, `_rest.csv.bz2`): a data file. A month may have several;
- an in-progress upload or checksum suffix (`.tmp`, `.md5`): ignored;
- another format's extension: a duplicate copy, which is skipped if its month has a data file.

Any other file matching `i94_*_sub*` raises an error, since skipping it could lose a month of data.
"""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from landfall import files

_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_CENTURY = 2000

# File extensions by format. A connector specified by class name is assumed to read SAS files.
_FORMAT_EXTENSIONS = {
    "avro": ("avro",),
    "csv": ("csv", "tsv", "txt"),
    "json": ("json", "jsonl", "ndjson"),
    "orc": ("orc",),
    "parquet": ("parquet",),
    "sas7bdat": ("sas7bdat",),
    "xml": ("xml",),
}
_COMPRESSION_SUFFIXES = ("", ".bz2", ".deflate", ".gz", ".lz4", ".snappy", ".zst")
_IN_PROGRESS_SUFFIXES = (
    "._COPYING_",
    ".crdownload",
    ".filepart",
    ".inprogress",
    ".part",
    ".partial",
    ".tmp",
)
_SIDECAR_SUFFIXES = (".crc", ".done", ".md5", ".sha1", ".sha256")

_STEM_PATTERN = re.compile(rf"i94_({'|'.join(_MONTHS)})([0-9]{{2}})_sub")
_STEM_GLOB = f"i94_{{{','.join(_MONTHS)}}}[0-9][0-9]_sub"


@dataclass(frozen=True, order=True)
class MonthlyFile:
    """A monthly data file. Instances sort chronologically rather than by name."""

    month: date
    path: str


def monthly_file_name(month: date) -> str:
    """Return the file name for a month, without an extension."""
    return f"i94_{_MONTHS[month.month - 1]}{month.year % 100:02d}_sub"


def monthly_file_glob(path: str, file_format: str) -> str:
    """Return a glob for the monthly files in a directory, or `path` itself if it names one."""
    path = path.rstrip("/")
    suffix_globs = ",".join(f"*{suffix}" for suffix in _file_suffixes(file_format))
    return path if _parse_month(path) else f"{path}/{_STEM_GLOB}{{,{suffix_globs}}}"


def list_monthly_files(
    spark: SparkSession, path: str, file_format: str
) -> list[MonthlyFile]:
    """List the monthly files, oldest first, without opening them.

    The path must exist; otherwise a typo would look like a directory with no new files.
    """
    path = path.rstrip("/")
    if not files.glob(spark, path):
        raise FileNotFoundError(f"there is no folder of monthly files at {path}")
    if _parse_month(path):
        return [
            MonthlyFile(_parse_month(file_path), file_path)
            for file_path in files.glob(spark, path)
        ]

    candidates = files.glob(spark, f"{path}/[iI]94_*_[sS][uU][bB]*")
    monthly_files = [
        MonthlyFile(_parse_month(file_path), file_path)
        for file_path in candidates
        if _parse_month(file_path)
        and file_path.endswith(("_sub", *_file_suffixes(file_format)))
    ]
    months = {file.month for file in monthly_files}
    known_suffixes = ("_sub", *_file_suffixes(*_FORMAT_EXTENSIONS))
    for file_path in candidates:
        is_recognised = _parse_month(file_path) in months and file_path.endswith(
            known_suffixes
        )
        if not is_recognised and not file_path.endswith(
            _IN_PROGRESS_SUFFIXES + _SIDECAR_SUFFIXES
        ):
            raise ValueError(
                f"cannot take {file_path} as a monthly file in the format {file_format}"
            )
    return sorted(monthly_files)


def extract_file_month(file_path: Column) -> Column:
    """Extract the month from the path of a monthly file or its part files; null if there is none.

    This runs for every row, so it uses substring operations instead of a regex.
    """
    path_suffix = F.substring_index(F.concat(F.lit("/"), file_path), "/i94_", -1)
    month = F.find_in_set(F.substring(path_suffix, 1, 3), F.lit(",".join(_MONTHS)))
    year = F.substring(path_suffix, 4, 2).try_cast("int") + _CENTURY
    return F.when(month > 0, F.make_date(year, month, F.lit(1)))


def _parse_month(path: str) -> date | None:
    stem_match = _STEM_PATTERN.match(path.rpartition("/")[2])
    return stem_match and date(
        _CENTURY + int(stem_match[2]), _MONTHS.index(stem_match[1]) + 1, 1
    )


def _file_suffixes(*file_formats: str) -> tuple[str, ...]:
    return tuple(
        f".{extension}{compression}"
        for file_format in file_formats
        for extension in _FORMAT_EXTENSIONS.get(
            file_format, _FORMAT_EXTENSIONS["sas7bdat"]
        )
        for compression in _COMPRESSION_SUFFIXES
    )
