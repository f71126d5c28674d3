"""Routing landed files to tables and binding their lines.

A file feeds a table when it sits directly in the landing folder, its name
ends with ``.csv`` (case-sensitive) and the text before its first dot is
exactly a known table name. ``users.0002.csv`` feeds ``users``;
``Users.1.csv``, ``users_2.csv``, ``users.1.CSV`` and ``users.csv.gz`` feed
nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import header_columns, table_name_of

DEFAULT_ROUTES = ("users", "transactions")
CSV_SUFFIX = ".csv"


def classify_files(
    listing: DataFrame,
    landing_folder: str,
    routes: Sequence[str] = DEFAULT_ROUTES,
    suffix: str = CSV_SUFFIX,
) -> DataFrame:
    """Add ``table_name``, ``handled`` (directly in the folder and named
    ``*.csv``), ``route`` (the table it feeds, or NULL) and ``reason`` (why
    it feeds nothing: ``subfolder``, ``not_csv`` or ``unknown_table``)."""
    table_name = table_name_of(F.col("file_name"))
    in_folder = F.col("folder") == F.lit(landing_folder)
    is_csv = F.col("file_name").endswith(suffix)
    known = table_name.isin(*routes)
    return listing.select(
        "*",
        table_name.alias("table_name"),
        (in_folder & is_csv).alias("handled"),
        F.when(in_folder & is_csv & known, table_name).alias("route"),
        F.when(~in_folder, F.lit("subfolder"))
        .when(~is_csv, F.lit("not_csv"))
        .when(~known, F.lit("unknown_table"))
        .alias("reason"),
    )


def sequence_files(files: DataFrame, name: str = "seq", order: Sequence[str] = ("landed_at", "file_id")) -> DataFrame:
    """Number files 1, 2, ... in landing order.

    The listing holds one row per file, metadata that stays small next to
    the lines (a million files is a few megabytes), so one task sorts it.
    Data rows are numbered with :func:`number_rows` instead.
    """
    return files.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def routed_files(
    listing: DataFrame,
    landing_folder: str,
    route: str | Sequence[str] | None = None,
    routes: Sequence[str] = DEFAULT_ROUTES,
    with_seq: bool = True,
) -> DataFrame:
    """Files routed to ``route`` (one name, several, or any), with their
    ``seq`` among the selected files in landing order when ``with_seq``."""
    files = classify_files(listing, landing_folder, routes).filter(F.col("route").isNotNull())
    if route is not None:
        wanted = [route] if isinstance(route, str) else list(route)
        files = files.filter(F.col("route").isin(*wanted))
    return sequence_files(files) if with_seq else files


def bind_lines(
    lines: DataFrame,
    files: DataFrame,
    raw_columns: Sequence[str],
    file_columns: Sequence[str] = ("seq", "file_name", "landed_at"),
) -> DataFrame:
    """Lines of ``files`` with their raw columns bound by header name.

    A raw column the file's header does not name is NULL, whatever the row
    table holds; column order in the file never matters. The file listing is
    much smaller than the lines, so Spark broadcasts it when its measured
    size allows and shuffles otherwise.
    """
    # Headers are split here, once for each file and not for each line.
    hdr = header_columns(F.col("header"))
    named = [(F.col("header").isNull() | F.array_contains(hdr, c)).alias(f"_has_{c}") for c in raw_columns]
    meta = files.select("file_id", *file_columns, hdr.alias("header_columns"), *named)
    bound = [F.when(F.col(f"_has_{c}"), F.col(c)).alias(c) for c in raw_columns]
    return lines.join(meta, "file_id").select("file_id", "line_no", *file_columns, *bound, "header_columns")


def line_fields(lines: DataFrame, columns: Sequence[str], header: Column) -> Column:
    """Header name -> raw text of each line: the whole line where ``fields``
    keeps it, else those of ``columns`` that the header names."""
    entries = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).alias("value")) for c in columns])
    bound = F.map_from_entries(F.filter(entries, lambda e: F.array_contains(header, e["key"])))
    return F.coalesce(F.col("fields"), bound) if "fields" in lines.columns else bound
