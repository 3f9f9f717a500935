"""Read and write ledgers, bank statements and findings reports as directories of CSV files."""

import csv
import uuid
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlens.functions.fields import null_if_marker, parse_time, split_record
from ledgerlens.functions.notations import (
    date_order,
    may_contain_day_first,
    parse_amount_lenient,
    parse_time_lenient,
    is_day_first,
)
from ledgerlens.functions.times import utc_now
from ledgerlens.operators.skew import lookup
from ledgerlens.schema import (
    FINDINGS_SCHEMA,
    REPORT_HEADERS,
    TRANSACTION_HEADERS,
    TRANSACTIONS_SCHEMA,
    SchemaError,
    build_schema,
)
from ledgerlens.storage import checkpoint, complete_output, write_output

# RFC 4180 with a header. Spark would otherwise escape with backslashes and trim values on write.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Columns generated by ``scan_transactions_csv``.
RESERVED_COLUMNS = (
    *TRANSACTIONS_SCHEMA.names,
    "raw_txn_ts",
    "raw_amount",
    "raw_record",
    "date_order",
)


def write_csv(
    df: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> None:
    """Overwrite the directory ``path`` with ``df``; an empty DataFrame writes only the header.

    ``headers`` selects, orders and renames the columns. Nulls are written as empty fields
    and empty strings as quoted empty fields.
    """
    headers = headers or {column: column for column in df.columns}
    string_df = df.selectExpr(*(f"string(`{column}`)" for column in headers))
    write_output(string_df.toDF(*headers.values()), path, "csv", **CSV_OPTIONS)


def _group_files_by_header(
    spark: SparkSession, path: str, detect_day_first: bool
) -> tuple[dict[str, list[str]], bool]:
    """Return the file paths grouped by header line, and a day-first hint.

    The hint is true if ``detect_day_first`` is set and any line matches ``may_contain_day_first``.
    A header that ends in CRLF keeps its carriage return. One row per file is collected to the
    driver, which is no more than the file listing Spark builds to plan the scan.
    """
    text = F.col("value")
    is_header_candidate = (F.col("_metadata.file_block_start") == 0) & ~text.isin(
        "", "\r"
    )
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.when(is_header_candidate, F.monotonically_increasing_id()).alias(
            "read_order"
        ),
        (F.lit(detect_day_first) & may_contain_day_first(text)).alias("hint"),
        text,
    )
    header = F.regexp_extract(
        F.min_by(text, "read_order"), r"\A\ufeff?([^\r]*+(?:\r\z)?)", 1
    )
    # Including collect_set makes Spark use hash aggregation instead of sorting the lines.
    header_rows = sorted(
        lines.groupBy("file").agg(header, F.collect_set("hint")).collect()
    )
    files_by_header = defaultdict(list)
    for file, line, _ in header_rows:
        if line is not None:
            files_by_header[line].append(file)
    return files_by_header, any(True in hints for _, _, hints in header_rows)


def _resolve_column_names(
    header: str, file: str, required: Mapping[str, str]
) -> list[str]:
    """Return a column name for each header field. ``required`` maps column names to CSV headers."""
    fields = next(csv.reader([header]))
    if missing := [field for field in required.values() if field not in fields]:
        raise SchemaError(f"{file}: the header lacks {', '.join(missing)}")
    if duplicates := [field for field in required.values() if fields.count(field) > 1]:
        raise SchemaError(f"{file}: the header repeats {', '.join(duplicates)}")
    name_by_field = {field: name for name, field in required.items()}
    counts = Counter(map(str.lower, fields))

    def name_extra_column(index: int, field: str) -> str:
        name = f"own_{field}" if field.lower() in RESERVED_COLUMNS else field
        return (
            name if field and counts[field.lower()] == 1 else f"{name or '_c'}{index}"
        )

    return [
        name_by_field.get(field) or name_extra_column(index, field)
        for index, field in enumerate(fields)
    ]


def _read_raw_fields(
    spark: SparkSession,
    path: str,
    files: list[str],
    names: list[str],
    multiline: bool,
    crlf: bool,
) -> DataFrame:
    """Read fields as strings from ``files``, or from all files if the list is empty.

    ``raw_record`` is set only for malformed records.
    """
    # With CRLF as the line separator, Spark would convert a quoted CRLF to LF. Split records on LF
    # instead, and strip the carriage return from the last field.
    strip_cr = crlf and multiline
    options = {**CSV_OPTIONS, "multiLine": multiline, "columnPruning": False}
    options.update(
        {"lineSep": "\n"} if strip_cr else {}, columnNameOfCorruptRecord="as_sent"
    )
    schema = build_schema(
        **{f"field{index}": StringType() for index in range(len(names))}
    )
    records = (
        spark.read.schema(schema.add("as_sent", StringType()))
        .options(**options)
        .csv(path)
    )

    def strip_line_ending(text: Column) -> Column:
        return F.regexp_replace(text, r"\r\n?\z", "") if strip_cr else text

    *fields, corrupt_record = map(F.col, records.columns)
    corrupt_record = strip_line_ending(corrupt_record)
    # Spark also marks records as corrupt when they only omit trailing fields.
    field_count = F.when(corrupt_record.isNull(), len(names)).otherwise(
        F.array_size(split_record(corrupt_record))
    )
    if strip_cr:
        records = records.where(~corrupt_record.eqNullSafe(""))
        fields = [
            F.when(
                field_count == position, F.nullif(strip_line_ending(field), F.lit(""))
            ).otherwise(field)
            for position, field in enumerate(fields, 1)
        ]
    file_path = F.col("_metadata.file_path")
    return (records.where(file_path.isin(files)) if files else records).select(
        *(field.alias(name) for field, name in zip(fields, names)),
        F.when(field_count <= len(names), None)
        .otherwise(corrupt_record)
        .alias("raw_record"),
        file_path.alias("_file"),
        F.col("_metadata.file_block_start").alias("_offset"),
    )


def _read_records(
    spark: SparkSession,
    path: str,
    files_by_header: Mapping[str, list[str]],
    required: Mapping[str, str],
    multiline: bool,
) -> DataFrame:
    """Read each file according to its own header and union the records by column name."""
    dfs = [
        _read_raw_fields(
            spark,
            path,
            files if len(files_by_header) > 1 else [],
            _resolve_column_names(header, files[0], required),
            multiline,
            crlf=header.endswith("\r"),
        )
        for header, files in files_by_header.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _assign_row_ids(records: DataFrame) -> DataFrame:
    """Add a sequential, zero-based ``row_id``, ordered by file name and then by position."""
    block_keys = ["_file", "_offset"]
    indexed = checkpoint(
        records.withColumn("_read_order", F.monotonically_increasing_id())
    )
    # The window has one row per file block, which is no more than Spark lists to plan the scan.
    running_count = F.sum(F.count("*")).over(Window.orderBy(*block_keys))
    id_offsets = indexed.groupBy(*block_keys).agg(
        (running_count - 1 - F.max("_read_order")).alias("_shift")
    )
    row_id = (F.col("_read_order") + F.col("_shift")).alias("row_id")
    with_offsets = lookup(indexed, id_offsets, block_keys, spread=["_read_order"])
    return with_offsets.select(row_id, "*").drop(*block_keys, "_read_order", "_shift")


def scan_transactions_csv(
    spark: SparkSession,
    path: str,
    row_id_header: str | None = None,
    time_format: str | None = None,
    multiline: bool = True,
    keep_raw: bool = False,
    day_first: bool | None = None,
) -> DataFrame:
    """Read a ledger or bank CSV file, or a directory of them, resolving columns by header name.

    Dates may have the year first or last, with ``-``, ``/`` or ``.`` as the separator, and a time
    with or without seconds. Amounts may use scientific notation.

    Extra columns are kept as strings, prefixed with ``own_`` if the name is in
    ``RESERVED_COLUMNS``. An unparseable date or amount becomes null. If a record has more fields
    than the header, all four transaction values become null, since they may be misaligned.

    Args:
        row_id_header: The header of a row ID column. If omitted, IDs are assigned in file order,
            at the cost of checkpointing the data to shared storage.
        time_format: A Spark datetime pattern that all dates must match, replacing lenient parsing.
        multiline: Whether quoted fields may contain line breaks. Multiline files are not
            splittable, so disable this for very large single files that have no such fields.
        keep_raw: Keep the source text as ``raw_txn_ts``, ``raw_amount`` and, for malformed records,
            ``raw_record``, so that validation can distinguish unparseable from missing values.
            Also adds ``date_order``, which records how a date was parsed without ``time_format``.
        day_first: Whether year-last dates start with the day. By default this is inferred as true
            if any of them starts with a number above 12.

    Raises:
        SchemaError: A header omits or duplicates a required column. The message names the file.
    """
    required = {
        **TRANSACTION_HEADERS,
        **({"row_id": row_id_header} if row_id_header else {}),
    }
    files_by_header, day_first_hint = _group_files_by_header(
        spark, path, day_first is None and not time_format
    )
    records = _read_records(
        spark, path, files_by_header or {"": [path]}, required, multiline
    )
    if row_id_header:
        records = records.drop("_file", "_offset")
        records = records.withColumn("row_id", F.col("row_id").cast("long"))
    else:
        records = _assign_row_ids(records)

    is_well_formed = F.isnull("raw_record")
    raw_values = {
        column: F.when(is_well_formed, null_if_marker(column))
        for column in TRANSACTION_HEADERS
    }
    if day_first_hint:
        # Verify the hint, which may come from another column. The scan stops at the first match.
        day_first = not records.where(is_day_first(raw_values["txn_ts"])).isEmpty()
    raw_ts = raw_values["txn_ts"]
    day_first = bool(day_first)
    txn_ts = (
        parse_time(raw_ts, time_format)
        if time_format
        else parse_time_lenient(raw_ts, day_first)
    )
    date_order_col = F.when(
        F.lit(not time_format), date_order(raw_ts, day_first)
    ).alias("date_order")
    extra_columns = [
        column.replace("`", "``")
        for column in records.columns
        if column not in RESERVED_COLUMNS
    ]
    raw_columns = [
        raw_ts.alias("raw_txn_ts"),
        raw_values["amount"].alias("raw_amount"),
        "raw_record",
        date_order_col,
    ]
    return records.select(
        "row_id",
        txn_ts.alias("txn_ts"),
        parse_amount_lenient(raw_values["amount"]).alias("amount"),
        raw_values["description"].alias("description"),
        raw_values["txn_id"].alias("txn_id"),
        *(f"`{column}`" for column in extra_columns),
        *(raw_columns if keep_raw else []),
    )


def write_findings_csv(
    findings: DataFrame, output_dir: str, by: Sequence[str] = ()
) -> None:
    """Overwrite ``<output_dir>/report`` with any ``by`` columns, then the seven report columns."""
    sorted_findings = findings.sortWithinPartitions(
        *by, "finding_type", "txn_id", "txn_ts"
    )
    write_csv(
        sorted_findings,
        f"{output_dir}/report",
        {**{column: column for column in by}, **REPORT_HEADERS},
    )


def read_findings_csv(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest report written by ``write_findings_csv``, preserving values exactly.

    Raises:
        FileNotFoundError: ``output_dir`` contains no complete report.
    """
    schema = build_schema(
        **{header: StringType() for header in REPORT_HEADERS.values()}
    )
    # Spark reads quoted empty strings as null unless nullValue is a sentinel that never occurs.
    options = {
        **CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    }
    report_path = complete_output(spark, f"{output_dir}/report")
    records = spark.read.schema(schema).options(**options).csv(report_path)
    typed_columns = [
        F.col(REPORT_HEADERS[field.name]).cast(field.dataType)
        for field in FINDINGS_SCHEMA
    ]
    return records.select(*typed_columns).toDF(*FINDINGS_SCHEMA.names)


def write_summary(summary: DataFrame, output_dir: str) -> None:
    """Overwrite ``<output_dir>/summary`` with the result of ``findings_summary``.

    Also overwrites ``<output_dir>/headline`` with the total count and a generation timestamp.
    """
    # There is only one row per type and severity, so write a single file.
    sorted_summary = summary.repartition(1).sortWithinPartitions(
        "finding_type", "severity"
    )
    write_csv(sorted_summary, f"{output_dir}/summary")
    count = F.sum("finding_count")
    headline = F.when(count > 0, F.format_string("Total findings: %d", count))
    timestamp_line = F.lit(f"\nGenerated: {utc_now():%Y-%m-%d %H:%M:%S} UTC")
    lines = summary.agg(F.concat(headline.otherwise("No findings."), timestamp_line))
    write_output(lines, f"{output_dir}/headline", "text")
