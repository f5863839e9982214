"""Crawled place records: strict JSON-lines ingest with whole-file rejection.

Input is a DataFrame of landed lines ``(file_name, line_no, landed_at, body)``,
one row per line of a crawler output file. A file is accepted only when every
one of its lines is exactly one JSON value (white space around it allowed);
one bad line rejects the whole file. A line holding a JSON array yields one
record per element, any other value one record.

Strictness: Spark's JSON-to-variant parser stops after the first value and
ignores what follows, so each body is parsed inside a two-element array whose
second element is the line's own digest, which the line cannot contain. The
line is valid exactly when that array parses with two elements and the digest
intact: trailing text, a second value or a truncated value all break it. One
parse per line, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hawkerlens.functions.json_values import as_array, as_text, json_type
from hawkerlens.sources import store

LINE_COLUMNS = ("file_name", "line_no", "landed_at", "body")


def end_mark(body: Column) -> Column:
    return F.sha2(body.cast("binary"), 256)


def with_end_mark(body: Column) -> Column:
    """Parse a line inside a two-element array ending with its digest."""
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit('\n,"'), end_mark(body), F.lit('"]')))


def _wrapped_ok(wrapped: Column, body: Column) -> Column:
    return (F.coalesce(F.array_size(as_array(wrapped)) == 2, F.lit(False))
            & F.coalesce(as_text(wrapped, "$[1]") == end_mark(body), F.lit(False)))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_ok`` (strict single-JSON-value check) and ``value`` (variant).

    An object that repeats a key is valid JSON; its last value counts.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return (lines.withColumn("__wrapped", with_end_mark(F.col("body")))
            .withColumn("line_ok", _wrapped_ok(F.col("__wrapped"), F.col("body")))
            .withColumn("value", F.when(F.col("line_ok"), F.try_variant_get("__wrapped", "$[0]", "variant")))
            .drop("__wrapped"))


def rejected_from_parsed(parsed: DataFrame) -> DataFrame:
    """Quarantine list from parsed lines: one row per file with a bad line.

    Columns: file_name, lines, bad_lines, first_bad_line, landed_at (latest).
    """
    stats = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("line_ok"), 1)).alias("bad_lines"),
        F.min(F.when(~F.col("line_ok"), F.col("line_no"))).alias("first_bad_line"),
        F.max("landed_at").alias("landed_at"))
    return stats.filter(F.col("bad_lines") > 0)


def rejected_files(lines: DataFrame) -> DataFrame:
    """Quarantine list: one row per landed file with at least one bad line."""
    return rejected_from_parsed(parse_lines(lines))


def records_from_parsed(parsed: DataFrame) -> DataFrame:
    """Records of accepted files from parsed lines.

    Columns: file_name, line_no, elem_pos, landed_at, src (variant). Rejected
    files are removed by an anti-join on the distinct bad file names. These are
    stored first: Spark then knows how few they are before it plans the join, and
    leaves the records where they lie.
    When ``parsed`` is a stored table the bad-file pass reads only the
    file_name and line_ok columns.
    """
    bad_files = store.stage(parsed.filter(~F.col("line_ok")).select("file_name").distinct(), "bad-files")
    good = parsed.join(bad_files, "file_name", "left_anti")
    elements = F.coalesce(as_array("value"), F.array(F.col("value")))
    return (good.select("file_name", "line_no", "landed_at", F.posexplode(elements).alias("elem_pos", "src"))
            .withColumn("elem_pos", F.col("elem_pos").cast("int")))


def raw_records(lines: DataFrame) -> DataFrame:
    """All records of accepted files, with ``landed_at`` kept for tie-breaks."""
    return records_from_parsed(staged_lines(lines))


def with_record_summary(records: DataFrame) -> DataFrame:
    """Add place_id (top-level placeId when it is a JSON string) and
    review_count (size of the reviews array, NULL when not an array)."""
    return (records
            .withColumn("place_id", F.when(json_type("src", "$.placeId") == "STRING",
                                           as_text("src", "$.placeId")))
            .withColumn("review_count", F.array_size(as_array("src", "$.reviews")).cast("int")))


RAW_COLUMNS = ("file_name", "line_no", "elem_pos", "place_id", "review_count", "src")


def ingest(lines: DataFrame) -> DataFrame:
    """The raw record table: one row per record of an accepted file.

    Columns: file_name, line_no, elem_pos, place_id, review_count, src.
    Repeated places are all kept.
    """
    return with_record_summary(raw_records(lines)).select(*RAW_COLUMNS)


def ingest_from_parsed(parsed: DataFrame) -> DataFrame:
    """The raw record table from already parsed lines."""
    return with_record_summary(records_from_parsed(parsed)).select(*RAW_COLUMNS)


def file_stats(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, accepted, records, review_occurrences, landed_at.

    Record and review counts come from each line's own parse, so the whole
    report is one aggregation over the lines with no join.
    """
    parsed = parse_lines(lines)
    elements = F.coalesce(as_array("value"), F.array(F.col("value")))
    per_line = parsed.select(
        "file_name", "landed_at", "line_ok",
        F.when(F.col("line_ok"), F.array_size(elements)).alias("n_records"),
        F.when(F.col("line_ok"), F.aggregate(
            F.transform(elements, lambda e: F.coalesce(F.array_size(as_array(e, "$.reviews")), F.lit(0))),
            F.lit(0), lambda acc, x: acc + x)).alias("n_reviews"))
    stats = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bool_and("line_ok").alias("accepted"),
        F.sum("n_records").alias("__records"),
        F.sum("n_reviews").alias("__reviews"),
        F.max("landed_at").alias("landed_at"))
    return stats.select(
        "file_name", "lines", "accepted",
        F.when(F.col("accepted"), F.col("__records")).otherwise(0).cast("bigint").alias("records"),
        F.when(F.col("accepted"), F.col("__reviews")).otherwise(0).cast("bigint").alias("review_occurrences"),
        "landed_at")


def read_crawl_lines(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Landed crawl lines stored as a Parquet table.

    Parsing is the CPU-heavy step; ``partitions`` spreads a table that lies in
    a few large row groups over that many tasks first.
    """
    lines = spark.read.parquet(path).select(*LINE_COLUMNS)
    return lines.repartition(partitions) if partitions else lines


def read_crawl_documents(spark: SparkSession, path: str) -> DataFrame:
    """Landed files of one JSON document each, as lines: the whole text is line 1."""
    return spark.read.parquet(path).select("file_name", F.lit(1).alias("line_no"), "landed_at", "body")


def staged_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines without their raw text, written once as Parquet and read back.

    The list of bad files and the records both come from this table, so the
    crawl is scanned and parsed once, and each reader takes the columns it needs.
    """
    return store.stage(parse_lines(lines).drop("body"), "parsed-lines")


def read_jsonl_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Crawler JSON-lines files as a line table (file_name, line_no, landed_at, body)."""
    return lines_of_files(read_crawl_files(spark, path_glob))


def _file_lines(value: Column) -> Column:
    # A trailing newline ends the last line rather than starting an empty one.
    return F.split(F.regexp_replace(value, r"\r?\n$", ""), r"\r?\n")


def parse_files(files: DataFrame) -> DataFrame:
    """Judge whole files ``(file_name, landed_at, value)`` without a shuffle.

    Each row holds one file, so a file's lines are parsed inside one task and
    the file is accepted when every line passes: an array ``forall``, with no
    join on file names. Adds ``lines`` (count), ``file_ok`` and ``parsed``
    (array of wrapped values, NULL for a bad line).
    """
    return (files.withColumn("__lines", _file_lines(F.col("value")))
            .withColumn("parsed", F.transform("__lines", with_end_mark))
            .withColumn("parsed", F.zip_with("parsed", "__lines", lambda w, line: F.when(_wrapped_ok(w, line), w)))
            .withColumn("lines", F.size("__lines").cast("bigint"))
            .withColumn("file_ok", F.forall("parsed", lambda w: w.isNotNull()))
            .drop("__lines"))


def records_of_files(files: DataFrame) -> DataFrame:
    """Records of accepted whole files: file_name, line_no, elem_pos, landed_at, src."""
    judged = parse_files(files).filter(F.col("file_ok"))
    per_line = judged.select("file_name", "landed_at", F.posexplode("parsed").alias("pos", "w")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "landed_at",
        F.try_variant_get("w", "$[0]", "variant").alias("value"))
    elements = F.coalesce(as_array("value"), F.array(F.col("value")))
    return (per_line.select("file_name", "line_no", "landed_at", F.posexplode(elements).alias("elem_pos", "src"))
            .withColumn("elem_pos", F.col("elem_pos").cast("int")))


def ingest_files(files: DataFrame) -> DataFrame:
    """The raw record table from whole files."""
    return with_record_summary(records_of_files(files)).select(*RAW_COLUMNS)


def rejected_of_files(files: DataFrame) -> DataFrame:
    """Quarantine list from whole files."""
    judged = parse_files(files).filter(~F.col("file_ok"))
    flags = F.transform("parsed", lambda w, i: F.when(w.isNull(), i + 1))
    bad = F.filter(flags, lambda x: x.isNotNull())
    return judged.select("file_name", "lines", F.size(bad).cast("bigint").alias("bad_lines"),
                         F.array_min(bad).cast("int").alias("first_bad_line"), "landed_at")


def read_crawl_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Crawler JSON-lines files read whole: one row per file, one file per task.

    ``file_name`` is the full path, so that files of the same name in different
    folders stay apart, and ``landed_at`` the file's modification time. Whole-file reads suit
    crawler output (many files of up to a few hundred lines); a single huge
    file is better landed as a line table.
    """
    return (spark.read.text(path_glob, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value")))


def lines_of_files(files: DataFrame) -> DataFrame:
    """Split whole-file text ``(file_name, landed_at, value)`` into lines."""
    return (files.select("file_name", "landed_at", F.posexplode(_file_lines(F.col("value"))).alias("pos", "body"))
            .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "landed_at", "body"))
