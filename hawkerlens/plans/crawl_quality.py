"""Data-quality reports over the crawl: field profile, type violations and
records that disagree across re-crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hawkerlens.functions.json_values import as_array, as_object, is_json_integer, is_json_number
from hawkerlens.functions.times import parse_iso_millis_z
from hawkerlens.plans.reviews import occurrences, place_rows
from hawkerlens.sources import crawl, store
from hawkerlens.sources.landing import table_path

REVIEW_FIELD_PREFIX = "reviews[]."

# Place columns compared across re-crawls; reviewsCount grows with every
# crawl, so it is not a conflict.
CONFLICT_COLUMNS = ("title", "categoryName", "city", "countryCode", "address", "postalCode",
                    "latitude", "longitude", "phone", "url")
REVIEW_CONFLICT_COLUMNS = ("placeId", "text", "stars", "reviewerId")

# Type rules checked by the violation report: (field path, rule).
PLACE_TYPE_RULES = (("postalCode", "whole"), ("reviewsCount", "whole"),
                    ("location.lat", "number"), ("location.lng", "number"))
REVIEW_TYPE_RULES = (("stars", "whole"), ("likesCount", "whole"),
                     ("reviewerNumberOfReviews", "whole"), ("isLocalGuide", "boolean"),
                     ("publishedAtDate", "iso_millis_z"))


def _objects_with_scope(records: DataFrame) -> DataFrame:
    """Every JSON object to profile, in one pass over the records: the record
    itself (scope 'top') and each element of its reviews array ('review')."""
    def scoped(scope: str, prefix: str, value):
        return F.struct(F.lit(scope).alias("scope"), F.lit(prefix).alias("prefix"), as_object(value).alias("obj"))

    reviews = F.coalesce(as_array("src", "$.reviews"), F.array().cast("array<variant>"))
    items = F.concat(F.array(scoped("top", "", F.col("src"))),
                     F.transform(reviews, lambda e: scoped("review", REVIEW_FIELD_PREFIX, e)))
    return (records.select(F.explode(items).alias("it"))
            .select("it.scope", "it.prefix", "it.obj").filter(F.col("obj").isNotNull()))


def field_profile(records: DataFrame) -> DataFrame:
    """Per field path: records it applies to, present, null and missing.

    Top-level keys are profiled over records that are JSON objects, review
    keys (``reviews[].key``) over review elements that are objects. Each
    object contributes its key/value entries plus one marker entry with a
    NULL key, so a single aggregation counts both the keys and the objects
    per scope; its result has one row per distinct key.
    """
    marker = F.array(F.struct(F.lit(None).cast("string").alias("key"),
                              F.lit(None).cast("variant").alias("value")))
    entries = (_objects_with_scope(records)
               .select("scope", "prefix", F.explode(F.concat(marker, F.map_entries("obj"))).alias("kv"))
               .select("scope", "prefix", "kv.key", "kv.value"))
    counted = entries.groupBy("scope", "prefix", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(~F.is_variant_null("value"), 1)).alias("present"),
        F.count(F.when(F.is_variant_null("value"), 1)).alias("nulls"))
    totals = counted.filter(F.col("key").isNull()).select("scope", F.col("n").alias("records"))
    fields = counted.filter(F.col("key").isNotNull())
    return (fields.join(totals, "scope")
            .select(F.concat("prefix", "key").alias("field"), "records", "present", "nulls",
                    (F.col("records") - F.col("present") - F.col("nulls")).alias("missing")))


# The checked number fields read as their JSON token text, to tell 5.0 from 5
# (the variant value keeps only the number).
TOKEN_STRUCT = ("struct<postalCode: string, reviewsCount: string, reviews: array<struct<stars: string, "
                "likesCount: string, reviewerNumberOfReviews: string>>>")
TOKEN_SCHEMA = f"array<{TOKEN_STRUCT}>"


def _violates(rule: str, type_name, value, token=None) -> F.Column:
    if rule == "whole":
        integer = is_json_integer(type_name)
        if token is not None:
            # A number token with a fraction or exponent is not a JSON integer.
            integer = integer & ~F.coalesce(token.rlike("[.eE]"), F.lit(False))
        ok = integer | ((type_name == "STRING") & F.try_variant_get(value, "$", "string").rlike(r"^[0-9]+\z"))
    elif rule == "number":
        ok = is_json_number(type_name)
    elif rule == "boolean":
        ok = type_name == "BOOLEAN"
    elif rule == "iso_millis_z":
        ok = (type_name == "STRING") & parse_iso_millis_z(F.try_variant_get(value, "$", "string")).isNotNull()
    else:
        raise ValueError(rule)
    checked = type_name.isNotNull() & (type_name != "VOID")
    return checked & ~ok


def _rule_checks(obj, rules, prefix: str, tokens=None):
    items = []
    for field, rule in rules:
        value = F.try_variant_get(obj, "$." + field, "variant")
        t = F.schema_of_variant(value)
        token = tokens[field] if tokens is not None and rule == "whole" else None
        items.append(F.when(_violates(rule, t, value, token),
                            F.struct(F.lit(prefix + field).alias("field"),
                                     F.to_json(value).alias("value"))))
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def type_violations(records: DataFrame) -> DataFrame:
    """One row per value that does not fit its column type.

    Missing keys and JSON null are never violations; a fractional number in
    a whole-number field is. ``value`` is the offending value as JSON text.
    Place and review checks are gathered into one array per record, so the
    records are read once. When ``records`` carries ``tokens`` (see
    ``type_violations_of_lines``) whole-number fields are also checked on
    their token text, so 5.0 counts as fractional.
    """
    pos = ["file_name", "line_no", "elem_pos"]
    has_tokens = "tokens" in records.columns
    reviews = F.coalesce(as_array("src", "$.reviews"), F.array().cast("array<variant>"))
    review_tokens = F.col("tokens.reviews") if has_tokens else None

    def tagged(checks, review_pos):
        return F.transform(checks, lambda v: F.struct(review_pos.alias("review_pos"), v["field"].alias("field"),
                                                      v["value"].alias("value")))

    place_found = tagged(_rule_checks(F.col("src"), PLACE_TYPE_RULES, "",
                                      F.col("tokens") if has_tokens else None), F.lit(None).cast("int"))
    review_found = F.flatten(F.transform(reviews, lambda e, i: tagged(
        _rule_checks(e, REVIEW_TYPE_RULES, REVIEW_FIELD_PREFIX,
                     F.element_at(review_tokens, i + 1) if has_tokens else None), i.cast("int"))))
    found = records.select(*pos, F.explode(F.concat(place_found, review_found)).alias("v"))
    return found.select(*pos, "v.review_pos", "v.field", "v.value")


def type_violations_of_lines(lines: DataFrame) -> DataFrame:
    """The type-violation report straight from landed lines, with token text.

    Each accepted line is read a second time by Spark's JSON reader into the
    checked fields as text (a single object reads as a one-element array),
    which keeps a number's written form. Lines whose elements are not all
    objects give no token text and are checked on the value alone.
    """
    parsed = store.stage(crawl.parse_lines(lines), "parsed-lines")
    bad_files = parsed.filter(~F.col("line_ok")).select("file_name").distinct()
    good = parsed.join(bad_files, "file_name", "left_anti")
    elements = F.coalesce(as_array("value"), F.array(F.col("value")))
    tokens = F.from_json("body", TOKEN_SCHEMA)
    token_list = F.when(F.size(tokens) == F.size(elements), tokens)
    paired = F.arrays_zip(elements.alias("src"),
                          F.coalesce(token_list, F.array_repeat(F.lit(None).cast(TOKEN_STRUCT),
                                                                F.size(elements))).alias("tokens"))
    records = (good.select("file_name", "line_no", F.posexplode(paired).alias("elem_pos", "r"))
               .select("file_name", "line_no", F.col("elem_pos").cast("int").alias("elem_pos"),
                       F.col("r.src").alias("src"), F.col("r.tokens").alias("tokens")))
    return type_violations(records)


def _distinct_with_null(col: str) -> F.Column:
    """Distinct values of a column within a group, NULL counting as one."""
    return F.count_distinct(F.col(col)) + F.max(F.col(col).isNull().cast("int"))


def place_conflicts(records: DataFrame) -> DataFrame:
    """(placeId, column) pairs whose re-crawled records disagree.

    Values are compared after typing, text exactly (a trailing space counts).
    The rows are unpivoted first so one grouped aggregate covers every column.
    """
    rows = place_rows(records).filter(F.col("placeId").isNotNull())
    long = rows.select("placeId", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
        for c in CONFLICT_COLUMNS])).alias("kv")).select("placeId", "kv.column_name", "kv.v")
    stats = long.groupBy("placeId", "column_name").agg(
        (F.count_distinct("v") + F.max(F.col("v").isNull().cast("int"))).alias("distinct_values"),
        F.count(F.lit(1)).alias("records"))
    return stats.filter(F.col("distinct_values") > 1)


def review_conflicts(occ: DataFrame) -> DataFrame:
    """Reviews whose occurrences disagree on placeId, text, stars or reviewerId."""
    stats = (occ.filter(F.col("reviewId").isNotNull()).groupBy("reviewId")
             .agg(F.count(F.lit(1)).alias("occurrences"),
                  *[(_distinct_with_null(c) > 1).alias(f"{c}_varies") for c in REVIEW_CONFLICT_COLUMNS]))
    any_varies = None
    for c in REVIEW_CONFLICT_COLUMNS:
        any_varies = F.col(f"{c}_varies") if any_varies is None else any_varies | F.col(f"{c}_varies")
    return stats.filter(any_varies)


def _records_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.raw_records(crawl.read_crawl_lines(spark, table_path(data_dir, "crawl_lines")))


def crawl_field_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return field_profile(_records_at(spark, data_dir))


def crawl_type_violations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_violations_of_lines(crawl.read_crawl_lines(spark, table_path(data_dir, "crawl_lines")))


def place_conflicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return place_conflicts(_records_at(spark, data_dir))


def review_dedup_conflicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_conflicts(occurrences(_records_at(spark, data_dir)))


def place_title_history(records: DataFrame) -> DataFrame:
    """Every distinct title a place carried across crawls, with how many
    records used it and when it was first and last landed; renamed places
    and spacing variants show up as several rows for one placeId."""
    rows = place_rows(records).filter(F.col("placeId").isNotNull())
    return rows.groupBy("placeId", "title").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"))


def place_title_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return place_title_history(_records_at(spark, data_dir))
