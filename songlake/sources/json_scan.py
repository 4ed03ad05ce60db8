"""Scans of JSON Lines files at any depth under an input root.

One rule decides which files are read: a file under the dataset folder whose name ends in
``.json`` (lower case), where neither the file nor any folder below the root starts with
``_`` or ``.``. Spark's file index skips most such names, and a filter on the path those it
reads (``_year=2001``); the glob filter keeps ``.json`` only, and recursive lookup makes
``year=2001`` an ordinary folder rather than a partition column. Listing is done by Spark's
parallel file index, never by a loop on the Spark driver. With the session setting
``songlake.input.gzip`` at ``true``, files named ``.json.gz`` are read as well.

Records are parsed with a fixed schema: a field whose value does not fit its type becomes NULL,
and a line that is not exactly one JSON object becomes an all-NULL row. Blank lines are skipped. A
number in a text field gives its text as written. Streams read their files by the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlake.schemas import LOG_SCHEMA, SONG_SCHEMA
from songlake.session import local_path, scratch_path

SONG_DIR = "song_data"
LOG_DIR = "log_data"
#: Session setting that lets scans read gzip-compressed files too.
GZIP_INPUT = "songlake.input.gzip"
_CORRUPT = "_corrupt_record"


def dataset_path(root: str, dataset: str) -> str:
    """The folder of one dataset (``song_data`` or ``log_data``) under an input root URI."""
    return f"{root.rstrip('/')}/{dataset}"


def file_names(spark: SparkSession) -> str:
    """The glob pattern of the files that scans read."""
    return "*.{json,json.gz}" if spark.conf.get(GZIP_INPUT, "false") == "true" else "*.json"


def _reader(spark: SparkSession, fmt_options: dict | None = None):
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", file_names(spark))
    for k, v in (fmt_options or {}).items():
        reader = reader.option(k, v)
    return reader


def qualified_prefix(root: str) -> str:
    """The root as Spark writes it in file paths (``file:/abs/path`` for local folders)."""
    local = local_path(root)
    if local is not None:
        return "file:" + local.rstrip("/")
    return root.rstrip("/")


def relative_path(file_path: Column, root: str) -> Column:
    """Path of a scanned file relative to the input root, ``/``-separated."""
    prefix = qualified_prefix(root) + "/"
    file_path = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.when(
        F.startswith(file_path, F.lit(prefix)), F.substring(file_path, len(prefix) + 1, 1 << 30)
    ).otherwise(F.regexp_extract(file_path, f"(?:^|/)((?:{SONG_DIR}|{LOG_DIR})/.*)$", 1))


def scan_json(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read every JSON Lines file at any depth under ``folder`` with a fixed ``schema``.

    Raises an error when the folder does not exist.
    """
    return records(scan_lines(spark, folder), schema)


def scan_song_json(spark: SparkSession, root: str) -> DataFrame:
    """Catalog records under ``<root>/song_data`` with the fixed 10-field schema."""
    return scan_json(spark, dataset_path(root, SONG_DIR), SONG_SCHEMA)


def scan_log_json(spark: SparkSession, root: str) -> DataFrame:
    """Activity records under ``<root>/log_data`` with the fixed 18-field schema."""
    return scan_json(spark, dataset_path(root, LOG_DIR), LOG_SCHEMA)


def _visible(file_path: Column, folder: str) -> Column:
    """Whether no name below ``folder`` starts with ``_`` or ``.``."""
    name = folder.rstrip("/").rsplit("/", 1)[-1]
    return ~F.substring_index(file_path, f"/{name}/", -1).rlike(r"(^|/)[_.]")


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every text line of the scanned files with its file path (``file_path, value``)."""
    return visible_lines(_reader(spark).text(folder), folder)


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same lines as a stream, from files as they land."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", file_names(spark))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return visible_lines(reader.text(folder), folder)


def visible_lines(texts: DataFrame, folder: str) -> DataFrame:
    lines = texts.select(F.col("_metadata.file_path").alias("file_path"), "value")
    return lines.where(_visible(F.col("file_path"), folder))


def _is_one_object(body: Column, schema: T.StructType) -> Column:
    """Whether a line holds one JSON object and nothing else: in brackets it is a list of one."""
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(_lenient(schema)))
    return F.coalesce(body.rlike(r"^\s*\{") & (F.size(listed) == 1), F.lit(False))


def _text_fields(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def _unquoted_texts(body: Column, schema: T.StructType) -> Column:
    """The line as a variant if some text field may hold anything but a text or null, else NULL. Few
    lines do, and only these need a second look."""
    unquoted = rf'"(?:{"|".join(_text_fields(schema))})"\s*:\s*[^"n\s]'
    return F.when(body.rlike(unquoted), F.try_parse_json(body))


def _kind(variant: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{name}", "variant"))


def _is_no_text(variant: Column, name: str) -> Column:
    """Whether a field holds a truth value, a list or an object."""
    return F.coalesce(_kind(variant, name).rlike("^(BOOLEAN|ARRAY|OBJECT)"), F.lit(False))


def _text_value(name: str) -> Column:
    """A text field of the parsed ``record``; numbers are taken from the line itself, as parsing
    rewrites them (1.50 to 1.5)."""
    parsed = F.col("record")[name]
    number = F.regexp_extract("value", rf'"{name}"\s*:\s*(-?[0-9][-+.0-9eE]*)', 1)
    is_number = _kind(F.col("unquoted"), name).rlike("^(BIGINT|DECIMAL|DOUBLE)") & (number != "")
    careful = F.when(is_number, number).when(~_is_no_text(F.col("unquoted"), name), parsed)
    return F.when(F.col("unquoted").isNull(), parsed).otherwise(careful)


def records(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """The records of text lines (``value``) with the fields of ``schema``."""
    body = F.col("value")
    record = F.when(_is_one_object(body, schema), F.from_json(body, schema))
    parsed = lines.where(body.rlike(r"\S")).select("value", record.alias("record"), _unquoted_texts(body, schema).alias("unquoted"))
    texts = set(_text_fields(schema))
    return parsed.select(*[F.when(F.col("record").isNotNull(), _text_value(n) if n in texts else F.col("record")[n]).alias(n) for n in schema.fieldNames()])


def json_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per JSON file read under ``song_data/`` and ``log_data/``: its ``path``
    relative to ``root`` and ``records``, the number of lines holding any non-blank
    character (lines that are not valid JSON count; blank lines do not)."""
    parts = []
    for dataset in (SONG_DIR, LOG_DIR):
        lines = scan_lines(spark, dataset_path(root, dataset))
        parts.append(
            lines.groupBy("file_path").agg(
                F.count_if(F.col("value").rlike("\\S")).cast("long").alias("records")
            )
        )
    files = parts[0].unionByName(parts[1])
    return files.select(relative_path(F.col("file_path"), root).alias("path"), "records")


def first_files(spark: SparkSession, folder: str, n: int) -> list[str]:
    """Paths of the ``n`` JSON files under ``folder`` that come first in path order.

    The choice depends on paths alone. Only paths are listed (no file content is read),
    the top ``n`` is a distributed take-ordered, and at most ``n`` paths reach the Spark driver.
    """
    listing = _reader(spark).format("binaryFile").load(folder).select("path").where(_visible(F.col("path"), folder))
    return [r.path for r in listing.orderBy("path").limit(n).collect()]


def scan_file_sample(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Catalog records of only the first ``n`` catalog files in path order, for a trial run."""
    paths = first_files(spark, dataset_path(root, SONG_DIR), n)
    if not paths:
        return spark.createDataFrame([], SONG_SCHEMA)
    return records(spark.read.text(paths), SONG_SCHEMA)


def _with_corrupt_column(schema: T.StructType) -> T.StructType:
    """A copy of ``schema`` with the column that keeps the text of a malformed record."""
    return T.StructType([*schema.fields, T.StructField(_CORRUPT, T.StringType())])


def _lenient(schema: T.StructType) -> T.StructType:
    """The same field names, all as text: parses any JSON object, so its failure means the
    line is not one JSON object at all."""
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


def _classify(body: Column, schema: T.StructType) -> Column:
    """NULL for a good line; 'not_json' or 'bad_type' for a bad one."""
    typed = _with_corrupt_column(schema)
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}
    typed_bad = F.from_json(body, typed, opts)[_CORRUPT].isNotNull()
    unquoted = _unquoted_texts(body, schema)
    for name in _text_fields(schema):
        typed_bad = typed_bad | _is_no_text(unquoted, name)
    return F.when(~_is_one_object(body, schema), F.lit("not_json")).when(typed_bad, F.lit("bad_type"))


def _judged_lines(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every line of the scanned files by its place (``file_path, split, at``), with the reason and
    text of bad ones."""
    place = [F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("at")]
    lines = _reader(spark).text(folder).select(*place, "value").where(_visible(F.col("file_path"), folder))
    judged = lines.withColumn("reason", F.when(F.col("value").rlike(r"\S"), _classify(F.col("value"), schema)))
    return judged.select("file_path", "split", "at", "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("body"))


def corrupt_records(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of raw lines that cannot be loaded: ``path, line_no, reason, body``.

    Catalog files are checked against the 10 catalog fields and log files against the 18 log
    fields. Reason 'not_json' marks a line that is not one complete JSON object; 'bad_type'
    one where a field holds a value its type cannot take. Blank lines are not records.

    Large files are read in splits. A line's number is its place in its split plus the lines of
    earlier splits, so the judgement of all lines is kept once under ``spark.checkpoint.dir``, and the
    number of lines per split is counted from there.
    """
    judged = _judged_lines(spark, dataset_path(root, SONG_DIR), SONG_SCHEMA).union(_judged_lines(spark, dataset_path(root, LOG_DIR), LOG_SCHEMA))
    path = scratch_path(spark, "judged-lines")
    judged.write.parquet(path)
    judged = spark.read.schema(judged.schema).parquet(path)
    splits = judged.groupBy("file_path", "split").agg(F.min("at").alias("first"), F.count("*").alias("lines"))
    earlier = F.sum("lines").over(Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn("before", F.coalesce(earlier, F.lit(0)))
    bad = judged.where("reason IS NOT NULL").join(splits, ["file_path", "split"])
    line_no = (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no")
    return bad.select(relative_path(F.col("file_path"), root).alias("path"), line_no, "reason", "body")


def quarantine_corrupt_records(
    spark: SparkSession, root: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the lines that cannot be loaded to a quarantine table at ``quarantine_path``
    and return the catalog and log records of every other line.

    Good lines are found by the same check over every field (not only the fields a later
    query selects), read line by line with splittable scans, and parsed with the fixed
    schema."""
    corrupt_records(spark, root).write.mode("overwrite").parquet(quarantine_path)
    good = []
    for dataset, schema in ((SONG_DIR, SONG_SCHEMA), (LOG_DIR, LOG_SCHEMA)):
        lines = scan_lines(spark, dataset_path(root, dataset)).where(F.col("value").rlike("\\S"))
        ok = lines.where(_classify(F.col("value"), schema).isNull())
        good.append(records(ok, schema))
    return good[0], good[1]
