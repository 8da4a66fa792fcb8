"""Change requests: JSON arrays of packets sent by the ERP, one request per file.

A packet is ``{"НаименованиеМетаданных": entity, "Данные": [rows]}``. Bodies
are parsed with Spark's Variant type, which keeps every decimal digit
(``from_json`` into strings can turn long decimals into doubles) and yields
null for invalid JSON, a cut-off body or a repeated object key.

Request order is the file name in byte order; positions inside a body are
zero-based.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# JSON keys of the packet envelope, as the ERP names them: the entity name and the row list.
ENTITY_KEY = "НаименованиеМетаданных"
ROWS_KEY = "Данные"


def _key_path(key: str) -> str:
    return f'$["{key}"]'


#: Columns of Spark's source for whole files.
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def requests_of_files(files: DataFrame) -> DataFrame:
    """Whole files as requests ``file_name, body, received_at``; ``body`` is null unless the bytes are valid UTF-8."""
    return files.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
        F.col("modificationTime").alias("received_at"),
    )


def read_change_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``*.json`` file directly inside ``folder`` as one request: ``file_name, body, received_at``.

    The glob is part of the path so that sub-folders are not scanned. Each file is read whole by one task; parallelism
    comes from the number of files. Bytes are never replaced or dropped: see :func:`requests_of_files`.
    """
    return requests_of_files(spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*.json"))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``packets`` (``array<variant>``, null when the body is not a JSON array) and ``items``.

    ``items`` is the number of packets, 0 for an unparseable body. The JSON parser stops after the first value, so
    the body is parsed as the first element of a list that ends with the body's hash: text after the array would
    come between the two.
    """
    parsed = (
        requests.withColumn("__mark", F.xxhash64("body"))
        .withColumn("__list", F.expr("try_parse_json(concat('[', body, ',', __mark, ']'))"))
        .withColumn(
            "packets",
            F.expr(
                "CASE WHEN size(try_variant_get(__list, '$', 'array<variant>')) = 2 "
                "AND try_variant_get(__list, '$[1]', 'bigint') = __mark "
                "THEN try_variant_get(__list, '$[0]', 'array<variant>') END"
            ),
        )
        .drop("__mark", "__list")
    )
    return parsed.withColumn("parse_ok", F.col("packets").isNotNull()).withColumn(
        "items", F.coalesce(F.size("packets"), F.lit(0)).cast("int")
    )


def variant_text(v: Column) -> Column:
    """The text of a JSON string value, else null (numbers, objects and null are not text)."""
    return F.when(F.call_function("schema_of_variant", v) == "STRING", v.cast("string"))


def packets_of(parsed: DataFrame) -> DataFrame:
    """One row per packet of a parseable body: ``file_name, packet_idx, entity, rows``.

    ``entity`` is the entity name when it is JSON text, else null; ``rows``
    is the row list as ``array<variant>``, null when missing or not a list.
    """
    exploded = parsed.filter(F.col("parse_ok")).select(
        "file_name", F.posexplode("packets").alias("packet_idx", "packet")
    )
    entity = F.call_function(
        "try_variant_get", F.col("packet"), F.lit(_key_path(ENTITY_KEY)), F.lit("variant")
    )
    rows = F.call_function(
        "try_variant_get", F.col("packet"), F.lit(_key_path(ROWS_KEY)), F.lit("array<variant>")
    )
    return exploded.select(
        "file_name",
        F.col("packet_idx").cast("int").alias("packet_idx"),
        variant_text(entity).alias("entity"),
        rows.alias("rows"),
    )


def rows_of(packets: DataFrame) -> DataFrame:
    """One row per element of each packet's row list: ``file_name, packet_idx, row_idx, entity, element``."""
    return packets.filter(F.col("rows").isNotNull()).select(
        "file_name", "packet_idx", "entity", F.posexplode("rows").alias("row_idx", "element")
    ).select("file_name", "packet_idx", F.col("row_idx").cast("int").alias("row_idx"), "entity", "element")


def element_fields(element: Column) -> Column:
    """A row element as ``map<string,variant>``; null when the element is not a JSON object."""
    return F.call_function("try_variant_get", element, F.lit("$"), F.lit("map<string,variant>"))


#: A number outside text, with all that comes before it since the last one; text is skipped whole.
_BARE_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def text_rows_of(requests: DataFrame) -> DataFrame:
    """One row per element of each row list, as text: ``file_name, packet_idx, row_idx, entity, row``.

    ``row`` maps keys to value text: strings unchanged, numbers and booleans as written, null for null; it is null for
    an element that isn't an object. A parsed number forgets how it was written (``95.0``), so the rows come from the
    body with its numbers put in quotes. Numbers inside a nested list or object keep those quotes.
    """
    quoted = F.call_function("try_parse_json", F.regexp_replace("body", _BARE_NUMBER, '$1"$2"'))
    packets = (
        parse_requests(requests)
        .withColumn("as_text", F.call_function("try_variant_get", quoted, F.lit("$"), F.lit("array<variant>")))
        .select("file_name", F.posexplode(F.arrays_zip("packets", "as_text")).alias("packet_idx", "both"))
    )
    entity = F.call_function("try_variant_get", "both.packets", F.lit(_key_path(ENTITY_KEY)), F.lit("variant"))
    rows = F.call_function("try_variant_get", "both.as_text", F.lit(_key_path(ROWS_KEY)), F.lit("array<variant>"))
    return rows_of(packets.select("file_name", "packet_idx", variant_text(entity).alias("entity"), rows.alias("rows"))).select(
        "file_name", "packet_idx", "row_idx", "entity",
        F.transform_values(element_fields(F.col("element")), lambda k, v: v.cast("string")).alias("row"),
    )
