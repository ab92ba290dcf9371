"""Framed CSV reports stored one download per row.

A report is a whole CSV file: two preamble lines (title and time frame), a header record,
the body (the national ``United States`` record and one record per state) and notes. Files
are parsed inside the row that holds them, with Spark's regular-expression functions, so
parsing is a narrow, map-only stage: no shuffle, no Python, and each download is processed
by exactly one task however many downloads there are.

Parsing rules: one leading byte-order mark is dropped; lines end at LF or CRLF; the first two
physical lines are skipped; the rest is read as comma-separated records with double-quote
quoting (a quoted field may span lines, a doubled quote is a quote); blank lines are skipped.
Fields ``N/A`` and empty become null, everything else is kept exactly as written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidypanel.functions.expressions import bind_by_name

TOTAL_LABEL = "United States"
KEY_COLUMN = "Location"
BODY_RECORDS = 52
NULL_TOKENS = ("N/A", "")

# One field: quoted as a whole (it may hold commas and line breaks), or anything up to a comma or
# the end of the line; a quote within such text and a lone CR are ordinary characters.
# Possessive quantifiers keep the regex engine from backtracking.
_VALUE = r'(?:"(?:[^"]++|"")*+"(?=,|\r?(?:\n|\z))|(?:[^,\r\n]++|\r(?!\n|\z))*+)'
_RECORD = rf"({_VALUE}(?:,{_VALUE})*+)\r?(?:\n|\z)"
# A field and its closing comma, applied to the record with a comma appended, so that every
# match is non-empty and empty fields (leading, inner or trailing) are all kept.
_FIELD = rf"({_VALUE}),"


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def strip_preamble(content: Column | str, preamble_lines: int = 2) -> Column:
    """Text after the byte-order mark and the first ``preamble_lines`` physical lines."""
    content = F.col(content) if isinstance(content, str) else content
    text = F.regexp_replace(content, F.lit("^\ufeff"), F.lit(""))
    if preamble_lines == 0:
        return text
    return F.coalesce(F.get(F.split(text, "\n", preamble_lines + 1), preamble_lines), F.lit(""))


def csv_records(
    content: Column | str,
    preamble_lines: int = 2,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> Column:
    """All records of a framed CSV file as ``array<array<string>>`` (header first)."""
    rest = strip_preamble(content, preamble_lines)
    lines = F.regexp_extract_all(rest, F.lit(_RECORD), 1)
    lines = F.filter(lines, lambda r: r != F.lit(""))

    return F.transform(lines, lambda r: _fields(r, null_tokens))


def _fields(record: Column, null_tokens: Sequence[str]) -> Column:
    """Fields of one record, unquoted, with ``null_tokens`` (quoted or not) as null."""
    raw = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD), 1)
    tokens = list(null_tokens) + [f'"{t}"' for t in null_tokens]
    if not null_tokens:
        return F.transform(raw, _unquote)
    return F.transform(
        raw, lambda f: F.when(f.isin(tokens), F.lit(None).cast("string")).otherwise(_unquote(f))
    )


def csv_header(
    content: Column | str, preamble_lines: int = 2, null_tokens: Sequence[str] = NULL_TOKENS
) -> Column:
    """Only the header record (the first non-blank record after the preamble); cheaper than
    parsing the whole file when only the layout matters. Null when there is none."""
    rest = strip_preamble(content, preamble_lines)
    first = F.regexp_extract(rest, r"^(?:\r?\n)*+" + _RECORD, 1)
    return F.when(first != F.lit(""), _fields(first, null_tokens))


def gives_rows(content: Column | str) -> Column:
    """True when parsing the download yields cells: its header names ``Location`` and some other
    column, and at least one record follows the header. Reads only the first two records."""
    header = csv_header(content)
    # Blank lines, the header, blank lines, and something that is not the last line's end.
    followed = rf"^(?:\r?\n)*+{_RECORD}(?:\r?\n)*+(?!\r?\z)"
    return F.coalesce(
        F.array_contains(header, F.lit(KEY_COLUMN))
        & F.exists(header, lambda h: ~h.eqNullSafe(F.lit(KEY_COLUMN)))
        & strip_preamble(content).rlike(followed),
        F.lit(False),
    )


def is_empty_file(content: Column | str) -> Column:
    """No text after an optional byte-order mark."""
    content = F.col(content) if isinstance(content, str) else content
    return F.regexp_replace(content, F.lit("^\ufeff"), F.lit("")) == F.lit("")


def with_records(files: DataFrame, content: str = "content") -> DataFrame:
    """Add ``records`` (every record, header first), ``header`` and ``parseable``.

    A download is parseable when it has a header record that names ``Location``.
    """
    return (
        files.withColumn("records", csv_records(F.col(content)))
        .withColumn("header", F.get(F.col("records"), 0))
        .withColumn(
            "parseable",
            F.coalesce(F.array_contains(F.col("header"), F.lit(KEY_COLUMN)), F.lit(False)),
        )
    )


def scan_report_csv(files: DataFrame) -> DataFrame:
    """One row per CSV record of every download, notes included: ``file_id, rec, cells``."""
    return with_records(files).select(
        "file_id", F.posexplode("records").alias("rec", "cells")
    )


def head_per_source(scanned: DataFrame, n: int = BODY_RECORDS) -> DataFrame:
    """Keep each file's header and its first ``n`` records (rows of ``scan_report_csv``),
    cutting off the notes: a per-file position filter, not a global ``limit``."""
    return scanned.where(F.col("rec") <= n)


def promote_header(files: DataFrame) -> DataFrame:
    """Bind every later record of each download to its own header, with no row limit.

    One row per record and header name: ``file_id, pos, column, value``; ``value`` is null when
    the record is shorter than the header. A header that repeats a name raises an error.
    """
    recs = with_records(files)
    checked = recs.withColumn(
        "header",
        F.when(
            F.col("header").isNull()
            | (F.size(F.array_distinct("header")) == F.size("header")),
            F.col("header"),
        ).otherwise(
            F.raise_error(
                F.concat(F.lit("repeated header name in file "), F.col("file_id").cast("string"))
            ).cast("array<string>")
        ),
    )
    rows = checked.select(
        "file_id",
        "header",
        F.posexplode(F.slice("records", 2, F.greatest(F.size("records") - 1, F.lit(0)))).alias(
            "pos", "cells"
        ),
    )
    return rows.select(
        "file_id",
        "pos",
        F.inline(
            F.transform(
                "header",
                lambda h, i: F.struct(h.alias("column"), F.get(F.col("cells"), i).alias("value")),
            )
        ),
    )


def body_records(files: DataFrame, n: int = BODY_RECORDS) -> DataFrame:
    """The first ``n`` records after the header of every parseable download.

    Columns: ``file_id, path, downloaded_at, pos, header, cells, location``. Positions count
    per file, so a file with fewer than ``n`` body records lets note records in (as a
    positional reader does).
    """
    return body_from_records(with_records(files), n)


def body_from_records(recs: DataFrame, n: int = BODY_RECORDS) -> DataFrame:
    """``body_records`` for downloads that already carry ``records`` (``with_records``)."""
    # Unparseable downloads explode an empty array rather than being filtered out, so the
    # predicate is not pushed below the parse (which would parse every file twice).
    body = F.when(F.col("parseable"), F.slice("records", 2, n))
    rows = recs.select(
        "file_id",
        "path",
        "downloaded_at",
        "header",
        F.posexplode(body).alias("pos", "cells"),
    )
    return rows.withColumn("location", bind_by_name("header", "cells", KEY_COLUMN))


def parse_report_files(files: DataFrame, n: int = BODY_RECORDS) -> DataFrame:
    """Long cells of every parseable download: one row per body record and header column
    other than ``Location``: ``file_id, path, downloaded_at, pos, location, column, value``."""
    return cells_from_records(with_records(files), n)


def cells_from_records(recs: DataFrame, n: int = BODY_RECORDS) -> DataFrame:
    """``parse_report_files`` for downloads that already carry ``records``."""
    body = body_from_records(recs, n)
    cells = F.filter(
        F.transform(
            "header",
            lambda h, i: F.struct(h.alias("column"), F.get(F.col("cells"), i).alias("value")),
        ),
        lambda s: ~s["column"].eqNullSafe(F.lit(KEY_COLUMN)),
    )
    return body.select(
        "file_id", "path", "downloaded_at", "pos", "location", F.inline(cells)
    )


def report_period(path: Column | str) -> Column:
    """Year in a ``coverage_by_state_<year>.csv`` name, else null."""
    path = F.col(path) if isinstance(path, str) else path
    year = F.regexp_extract(path, r"coverage_by_state_([0-9]{4})\.csv$", 1)
    return F.when(year != F.lit(""), year.cast("int"))


def latest_report_editions(files: DataFrame) -> DataFrame:
    """Current edition of every path: among the downloads that parse to at least one cell, the
    one with the greatest ``downloaded_at`` (ties: greater ``file_id``).

    Columns: ``path, file_id, downloaded_at, downloads, period``; ``downloads`` counts every
    download of the path, unparseable ones included. One small aggregate per path.
    """
    flagged = files.select("file_id", "path", "downloaded_at", gives_rows("content").alias("parseable"))
    latest = F.max(
        F.when(F.col("parseable"), F.struct("downloaded_at", "file_id"))
    ).alias("latest")
    agg = flagged.groupBy("path").agg(latest, F.count("file_id").alias("downloads"))
    return agg.where(F.col("latest").isNotNull()).select(
        "path",
        F.col("latest.file_id").alias("file_id"),
        F.col("latest.downloaded_at").alias("downloaded_at"),
        "downloads",
        report_period("path").alias("period"),
    )


def latest_edition_files(files: DataFrame, paths: Sequence[str] | None = None) -> DataFrame:
    """Downloads that are the current edition of their path, optionally only for ``paths``.

    The path filter is applied first, so Parquet skips every other report.
    """
    if paths is not None:
        files = files.where(F.col("path").isin(list(paths)))
    editions = latest_report_editions(files).select("file_id")
    if paths is not None:  # one row per path
        editions = F.broadcast(editions)
    return files.join(editions, "file_id", "left_semi")


def latest_body_records(
    files: DataFrame, paths: Sequence[str], n: int = BODY_RECORDS
) -> DataFrame:
    """Body records of the current edition of each of ``paths``."""
    return body_records(latest_edition_files(files, paths), n)


def bind_columns(records: DataFrame, names: Sequence[str], aliases: Sequence[str] | None = None):
    """Columns of body records bound by header name (absent names give null)."""
    aliases = list(names) if aliases is None else list(aliases)
    return [bind_by_name("header", "cells", n).alias(a) for n, a in zip(names, aliases)]


def report_name(path: Column | str) -> Column:
    """File name of a report path without folder and ``.csv``."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"([^/]*?)(\.csv)?$", 1)
