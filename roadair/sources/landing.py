"""The landing folder: JSON files of readings, one object per file or JSON Lines.

Files are read line by line (lines end at ``\\n`` only), which lets Spark split a
large gateway file across tasks; every row keeps its file path. A line that is
empty or white space only is no row; a line that is not a JSON object is kept
raw in ``_corrupt_record``. Keys are matched exactly, case included.

Line numbers need a file's lines in order, so only files that hold a corrupt
line are read whole again, to number their lines for the quarantine.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadair.functions.parsing import is_blank
from roadair.sources.files import list_files, read_lines

READING_FIELDS = ("sensor_id", "timestamp", "vehicle_count", "average_speed_kmh", "co2_level_ppm")
CORRUPT = "_corrupt_record"
# Files modified long before they land are still new to the stream.
MAX_FILE_AGE = "36500d"


def _stream_lines(spark: SparkSession, root: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(root).select(_relative(root).alias("source_path"), F.col("_metadata.file_modification_time").alias("file_version"),
                                    F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"))


def _marker(root: str) -> str:
    return re.sub("^file:/+", "/", root) + "/"  # local roots may have one slash or three


def _relative(root: str):
    """The file's path below `root`. File paths are given as URLs, in which some characters are escaped."""
    path = F.col("_metadata.file_path")
    plain = F.when(path.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))).otherwise(path)
    return F.substring(plain, F.instr(plain, _marker(root)) + len(_marker(root)), F.length(plain))


def read_landing_lines(spark: SparkSession, landing_root: str, streaming: bool = False,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Non-blank lines of every landing file: ``source_path`` (relative to `landing_root`), ``line_no`` (NULL),
    ``file_version`` (when the file was last modified) and ``line``.

    With `streaming`, Spark's file stream reads them, which remembers every file on the driver.
    """
    if streaming:
        return _not_blank(_stream_lines(spark, landing_root.rstrip("/"), max_files_per_trigger))
    return lines_of_files(list_files(spark, landing_root))


def lines_of_files(files: DataFrame, numbered: bool = False) -> DataFrame:
    """Non-blank lines of the given landing files; if `numbered`, with their 1-based line numbers (blank lines still counted)."""
    return _not_blank(read_lines(files, numbered))


def _not_blank(lines: DataFrame) -> DataFrame:
    return lines.where(~is_blank("line")).select("source_path", "line_no", "file_version", "line")


def reading_schema(fields=READING_FIELDS) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields] + [T.StructField(CORRUPT, T.StringType())])


JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false",
                "allowNonNumericNumbers": "false"}


def single_value(line) -> "F.Column":
    """True unless the line holds more than one JSON value (the parser stops after the first).

    Only lines with a ``}`` before their last character, or not ending in ``}``,
    can hide a second value; those are parsed again wrapped in ``[...]``, which
    fails unless the text is exactly one value.
    """
    line = F.col(line) if isinstance(line, str) else line
    text = F.rtrim(line)
    suspicious = (F.instr(text, "}") < F.length(text)) | ~text.endswith("}")
    wrapped = F.size(F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<string>",
                                 {"allowSingleQuotes": "false"}))
    return F.when(suspicious, F.coalesce(wrapped == 1, F.lit(False))).otherwise(True)


def _parsed(line: str, schema: T.StructType):
    """from_json, with a line holding anything beyond one JSON object marked corrupt."""
    j = F.from_json(line, schema, JSON_OPTIONS)
    ok = j[CORRUPT].isNull() & single_value(line)
    return F.when(ok, j).otherwise(F.struct(*[(F.col(line) if f.name == CORRUPT else F.lit(None).cast(f.dataType))
                                              .alias(f.name) for f in schema.fields]))


#: Columns bronze adds itself. A key of the same name is kept in a column named ``<key>_sent``.
OWN_COLUMNS = ("source_path", "line_no", "file_version", "ingested_at", "ingest_batch", "rescued_values")
SENT = "_sent"


def column_of(key: str) -> str:
    """Bronze column that keeps a JSON key."""
    return key + SENT if key.lower() in OWN_COLUMNS else key


def key_of(column: str) -> str:
    """JSON key that a bronze column keeps."""
    return column.removesuffix(SENT) if column.removesuffix(SENT).lower() in OWN_COLUMNS else column


# Numbers the parser writes back differently: trailing zeros, exponents, minus zero, very small, large or long ones.
_REWRITTEN = (r"[:,\[\s](?:-0|-?[0-9]+(?:\.(?:00|[0-9]*0(?![0-9]))|(?:\.[0-9]+)?[eE])|-?[0-9]{7,}\.|-?[0-9.]{16})")
_STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)'
# Private-use characters that mark where a number begins and ends.
_OPEN, _CLOSE = "\ue000", "\ue001"


def rewritten(line: "F.Column") -> "F.Column":
    """Whether the parser would write a number of the line in another way."""
    return line.rlike(_REWRITTEN) & ~line.contains(_OPEN)


def numbers_as_text(line: "F.Column") -> "F.Column":
    """The line with every number outside a string as a marked string."""
    marked = F.regexp_replace(line, F.lit(_STRING_OR_NUMBER), F.lit(f"$1{_OPEN}$2{_CLOSE}"))
    marked = F.replace(marked, F.lit(_OPEN + _CLOSE), F.lit(""))
    return F.replace(F.replace(marked, F.lit(_OPEN), F.lit(f'"{_OPEN}')), F.lit(_CLOSE), F.lit(f'{_CLOSE}"'))


def unmarked(value: "F.Column") -> "F.Column":
    return F.regexp_replace(value, f'"?{_OPEN}([^{_CLOSE}]*){_CLOSE}"?', "$1")


def parse_lines(lines: DataFrame, fields=READING_FIELDS) -> DataFrame:
    """Parse each line as a JSON object into text columns `fields`; unparseable lines go to ``_corrupt_record``.

    Strings are decoded; numbers and nested values keep their JSON text; a JSON
    null or a missing key is NULL. Lines with numbers such as 12.50 or 1e2,
    which the parser would rewrite, are parsed once more with numbers as text.
    """
    schema = reading_schema([key_of(f) for f in fields])
    other = [c for c in lines.columns if c != "line"]
    line = F.col("line")
    if not fields:
        return lines.select(*other, _parsed("line", schema)[CORRUPT].alias(CORRUPT))
    parsed = lines.select(*other, _parsed("line", schema).alias("j"),
                          F.when(rewritten(line), F.from_json(numbers_as_text(line), schema, JSON_OPTIONS)).alias("as_text"))
    valid = F.col("j")[CORRUPT].isNull() & F.col("as_text").isNotNull()
    values = [F.when(valid, unmarked(F.col("as_text")[f.name])).otherwise(F.col("j")[f.name]) for f in schema.fields[:-1]]
    return parsed.select(*other, *[v.alias(name) for v, name in zip(values, fields)], F.col("j")[CORRUPT].alias(CORRUPT))


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not JSON objects, with file, line number, text and length in code points."""
    probe = _parsed("line", reading_schema(()))
    return (lines.withColumn("j", probe).where(F.col(f"j.{CORRUPT}").isNotNull())
            .select(F.col("source_path").alias("path"), "line_no", "line", F.length("line").alias("chars")))


def object_fields(lines: DataFrame) -> DataFrame:
    """Top-level keys of every line that parses as a JSON object, with the kind of each value.

    Columns: ``source_path``, ``field``, ``is_null``, ``is_nested``.
    """
    probe = _parsed("line", reading_schema(()))
    objects = (lines.where(F.col("line").isNotNull()).withColumn("j", probe).where(F.col(f"j.{CORRUPT}").isNull())
               .select("source_path", F.expr("try_parse_json(line)").alias("doc")))
    spark = lines.sparkSession
    entries = objects.lateralJoin(spark.tvf.variant_explode_outer(F.col("doc").outer()))
    kind = F.expr("schema_of_variant(value)")
    return (entries.where(F.col("key").isNotNull())
            .select("source_path", F.col("key").alias("field"), F.expr("is_variant_null(value)").alias("is_null"),
                    (kind.startswith("OBJECT") | kind.startswith("ARRAY")).alias("is_nested")))


def infer_fields(lines: DataFrame) -> DataFrame:
    """Per distinct key (exact case): objects holding it, files, null values and nested values."""
    return (object_fields(lines).groupBy("field")
            .agg(F.count(F.lit(1)).alias("objects"), F.count_distinct("source_path").alias("files"),
                 F.count_if("is_null").alias("null_objects"), F.count_if("is_nested").alias("nested_objects")))
