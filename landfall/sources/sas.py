"""Decode SAS7BDAT files with pandas, one file at a time per task.

Each file must fit in a task's memory and within Spark's 2 GB limit for a single value. For larger
files, set the source's format to a connector instead.
"""

import io
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.frames import Columns, to_ddl_schema

SAS_FORMAT = "sas7bdat"

_ROWS_PER_BATCH = 50_000


def decode_sas(
    files_df: DataFrame, columns: Columns, encoding: str = "infer"
) -> DataFrame:
    """Decode each row's `content` into `columns`, passing the other input columns through.

    SAS has only strings and doubles, so all non-string columns are returned as doubles. Missing
    numbers and blank strings become null, and padding is stripped. Names match case-insensitively,
    extra columns are ignored, and `lacking` lists the columns missing from a file. A file that
    cannot be fully decoded yields a final row with the error message in `fault`.
    """
    sas_types = {
        name: "string" if dtype == "string" else "double"
        for name, dtype in columns.items()
    }
    passthrough_cols = dict(files_df.drop("content").dtypes)
    schema = to_ddl_schema(
        {**sas_types, **passthrough_cols, "lacking": "string", "fault": "string"}
    )
    return files_df.mapInPandas(
        partial(_decode_files, list(sas_types), encoding), schema
    )


def read_sas(
    spark: SparkSession, paths: Sequence[str], columns: Columns, encoding: str = "infer"
) -> DataFrame:
    """Read SAS files, adding `file_path` to each row. Fail on a corrupt file or missing column."""
    files_df = spark.read.format("binaryFile").load(list(paths))
    df = decode_sas(
        files_df.select("_metadata.file_path", "content"), columns, encoding
    )
    error = F.coalesce("fault", F.concat(F.lit("no column "), "lacking"))
    error_message = F.format_string("cannot read %s: %s", "file_path", error)
    return df.where(F.isnull(F.assert_true(error.isNull(), error_message))).drop(
        "lacking", "fault"
    )


def _decode_files(
    names: list[str], encoding: str, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for file_row in (row for batch in batches for row in batch.to_dict("records")):
        try:
            for chunk in _decode(file_row.pop("content"), names, encoding):
                yield chunk.assign(**file_row, fault=None)
        except (ValueError, LookupError, AttributeError, AssertionError) as error:
            error_message = f"{type(error).__name__}: {error}"
            yield pd.DataFrame(
                [
                    {
                        **dict.fromkeys(names),
                        **file_row,
                        "lacking": None,
                        "fault": error_message,
                    }
                ]
            )


def _decode(content: bytes, names: list[str], encoding: str) -> Iterator[pd.DataFrame]:
    options = {"format": SAS_FORMAT, "encoding": encoding, "chunksize": _ROWS_PER_BATCH}
    with pd.read_sas(io.BytesIO(content), **options) as reader:
        reader.convert_dates = False
        rows_read = 0
        for chunk in reader:
            chunk, rows_read = chunk.rename(columns=str.lower), rows_read + len(chunk)
            missing_cols = [name for name in names if name not in chunk]
            chunk = chunk.assign(**dict.fromkeys(missing_cols))[names]
            yield chunk.assign(lacking=", ".join(missing_cols) or None)
        if rows_read != reader.row_count:
            raise ValueError(
                f"the file ends after {rows_read} of {reader.row_count} rows"
            )


# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
