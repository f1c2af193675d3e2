"""Export Form 101 as one checksummed file per reporting period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit
from pyspark.sql.types import StructType

from ledgerload import filesystem
from ledgerload.operators.frames import create_local_df
from ledgerload.report.form_101 import PERIOD, in_form_order
from ledgerload.sinks.delimited import write_delimited
from ledgerload.sinks.named_files import MANIFEST_COLUMNS, write_named_files

MANIFEST_FOLDER = "_manifest"


def export_by_period(form_df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``f101_FROM_TO.csv`` for each period, then write and return the manifest.

    Records are sorted, so the same rows always give the same bytes and checksum. The manifest, in
    ``_manifest``, is cleared first and written last, so every file it lists is complete and current.
    Stale files for periods no longer in the form stay in the directory but are not listed.
    """
    spark = form_df.sparkSession
    manifest_dir = f"{output_dir}/{MANIFEST_FOLDER}"
    if filesystem.exists(spark, manifest_dir):
        empty_manifest_df = create_local_df(
            spark, [], StructType.fromDDL(MANIFEST_COLUMNS)
        )
        write_delimited(empty_manifest_df, manifest_dir)
    period_dates = [coalesce(col(name).cast("string"), lit("none")) for name in PERIOD]
    file_name = format_string("f101_%s_%s.csv", *period_dates)
    manifest_df = write_named_files(in_form_order(form_df), file_name, output_dir)
    write_delimited(manifest_df.hint("rebalance"), manifest_dir)
    return manifest_df
