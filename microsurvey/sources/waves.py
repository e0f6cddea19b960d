"""Raw wave deliveries: dictionary, manifest, headers and typed ingest.

New survey waves arrive as CSV text, one row per line, in chunks that may be
delivered again later (the latest delivery of a chunk replaces the earlier
ones). Columns drift by year: they are reordered, old-era variables vanish,
extra variables appear, and some years quote header names or text cells. So
the ingest binds every cell by header name, never by position:

1. keep the latest delivery of each (file, chunk);
2. split each line into cells (commas outside double quotes) and look every
   wanted variable up in its own delivery's header;
3. clean cells (trim spaces, drop enclosing quotes; empty or ``NA`` is null)
   and cast them to the dictionary type, unparseable cells becoming null;
4. leave out lines whose field count differs from their header's.

All of it is column expressions over the line table plus joins to small
per-delivery and per-file tables; no file is read whole by one task and the
driver only sees the dictionary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELIVERY = ["file_name", "chunk_id", "delivered_at"]
CHUNK = ["file_name", "chunk_id"]

#: Spark type of each dictionary type code; a blank code is read as a long id.
TYPE_CODES = {"i": "int", "d": "double", "c": "string", "": "bigint"}
#: Variables that hold person or household ids, read as long whatever the code.
ID_VARIABLES = ("RB220", "RB230", "RB240")

#: First column of each file type: its survey-year variable.
YEAR_VARIABLE = {"d": "DB010", "h": "HB010", "r": "RB010", "p": "PB010"}
#: Key columns of each file type.
KEY_VARIABLES = {"d": ("DB010", "DB030"), "h": ("HB010", "HB030"), "r": ("RB010", "RB030"), "p": ("PB010", "PB030")}
#: Stored table name of each file type.
TABLE_OF_TYPE = {"d": "hh_register", "h": "hh_detail", "r": "person_register", "p": "adult_detail"}


# ---------------------------------------------------------------- cells

def _strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def balanced(line: Column) -> Column:
    """The line, with a closing quote added when its quotes are unbalanced, so
    an unclosed quote runs to the end of the line."""
    return F.when(_count(line, '"') % 2 == 1, F.concat(line, F.lit('"'))).otherwise(line)


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def split_fields(line: Column) -> Column:
    """Cells of a CSV line, split at commas outside double quotes.

    Lines without quotes take the plain split; the quote-aware pattern only
    runs on lines that have quotes. It reads a line once, whatever its length:
    each match is a comma and the cell that follows it.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), balanced(line)), F.lit(r',((?:[^",]++|"[^"]*+")*+)'), 1)
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(quoted)


def field_count(line: Column) -> Column:
    """Number of commas outside double quotes, plus one."""
    unquoted = F.when(F.instr(line, '"') == 0, line).otherwise(F.regexp_replace(balanced(line), '"[^"]*"', ""))
    return _count(unquoted, ",") + 1


def clean_cell(cell: Column) -> Column:
    """Trim spaces and remove surrounding double quotes; empty or NA is null."""
    c = F.regexp_extract(cell, r'^\s*"?\s*(.*?)\s*"?\s*$', 1)
    return F.nullif(F.nullif(c, F.lit("")), F.lit("NA"))


def clean_cells(line: Column) -> Column:
    """All cells of a line, cleaned. A line without quotes, spaces and line ends has
    clean cells already, apart from the empty ones and ``NA``."""
    cells = split_fields(line)
    return F.when(line.rlike(r'[\s"\x85\u2028\u2029]'), F.transform(cells, clean_cell)).otherwise(cells)


def clean_name(cell: Column) -> Column:
    """A header field as a variable name (trimmed, unquoted, case kept)."""
    return F.trim(F.regexp_replace(F.trim(cell), r'^"(.*)"$', "$1"))


# ---------------------------------------------------------------- metadata

def dictionary_scan(dictionary: DataFrame) -> DataFrame:
    """Active variables of each file type with their Spark types.

    Lines after the ``var,type`` header, trimmed; ``#`` lines are switched off
    and blank lines skipped. ``position`` is the rank among the type's active
    lines. The dictionary is a fixed metadata table, so its window is small.
    """
    text = _strip_ws(F.col("line"))
    lines = dictionary.where(F.col("line_no") != 1).select("kind", "line_no", text.alias("t"))
    lines = lines.where((F.col("t") != "") & ~F.col("t").startswith("#"))
    comma = F.instr(F.col("t"), ",")
    var = _strip_ws(F.when(comma > 0, F.expr("substring(t, 1, instr(t, ',') - 1)")).otherwise(F.col("t")))
    code = _strip_ws(F.when(comma > 0, F.expr("substring(t, instr(t, ',') + 1)")).otherwise(F.lit("")))
    lines = lines.select("kind", "line_no", var.alias("var"), code.alias("code"))
    stype = F.lit(None).cast("string")
    for k, v in TYPE_CODES.items():
        stype = F.when(F.col("code") == k, F.lit(v)).otherwise(stype)
    is_id = F.col("var").endswith("030") | F.col("var").isin(*ID_VARIABLES)
    stype = F.when(is_id, F.lit("bigint")).otherwise(stype)
    pos = F.row_number().over(Window.partitionBy("kind").orderBy("line_no"))
    return lines.select("kind", "var", "code", stype.alias("spark_type"), pos.cast("int").alias("position"))


def wanted_variables(dictionary: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """Dictionary as ``{kind: [(var, spark_type), ...]}`` in dictionary order.

    The dictionary is a fixed list of variables (it does not grow with the
    data), and the output schema must be known when the plan is built, so it
    is read on the driver.
    """
    out: dict[str, list[tuple[str, str]]] = {}
    for row in dictionary_scan(dictionary).orderBy("kind", "position").collect():
        out.setdefault(row["kind"], []).append((row["var"], row["spark_type"]))
    return out


def with_file_year(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines of manifest files with their ``year`` and ``type``. The manifest
    has one row per wave file (a fixed list), so it is broadcast."""
    m = manifest.select(F.col("filename").alias("file_name"), "year", "type")
    return lines.join(F.broadcast(m), ["file_name"], "inner")


def variable_catalog(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Variables named in each delivered file's header lines, with their first
    1-based position."""
    headers = with_file_year(lines.where(F.col("line_no") == 1), manifest)
    fields = headers.select("year", "type", F.posexplode(split_fields(F.col("line"))).alias("pos", "cell"))
    fields = fields.select("year", "type", clean_name(F.col("cell")).alias("var"), (F.col("pos") + 1).alias("pos"))
    out = fields.groupBy("year", "type", "var").agg(F.min("pos").cast("int").alias("position"))
    return out.select(F.col("year").cast("int").alias("year"), "type", "var", "position")


def variable_availability(lines: DataFrame, manifest: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each delivered wave's wanted variables, present or missing."""
    cat = variable_catalog(lines, manifest)
    waves = cat.select("year", "type").distinct()
    dic = dictionary_scan(dictionary).select(F.col("kind").alias("type"), "var", "spark_type")
    wanted = waves.join(F.broadcast(dic), ["type"], "inner")
    present = cat.select("year", "type", "var").withColumn("__p", F.lit(True))
    out = wanted.join(present, ["year", "type", "var"], "left")
    return out.select(
        F.col("year").cast("int").alias("year"), "type", "var", "spark_type",
        F.coalesce(F.col("__p"), F.lit(False)).alias("available"),
    )


def manifest_scan(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each manifest entry with its delivered chunks and deliveries."""
    deliveries = lines.select(*DELIVERY).distinct()
    per_file = deliveries.groupBy("file_name").agg(
        F.countDistinct("chunk_id").alias("n_chunks"),
        F.count(F.lit(1)).alias("n_deliveries"),
        F.max("delivered_at").alias("last_delivered_at"),
    )
    m = manifest.select("year", "type", F.col("filename").alias("file_name"))
    out = m.join(per_file, ["file_name"], "left")
    n_chunks = F.coalesce(F.col("n_chunks"), F.lit(0)).cast("long")
    return out.select(
        F.col("year").cast("int").alias("year"), "type", F.col("file_name").alias("filename"),
        n_chunks.alias("n_chunks"),
        F.coalesce(F.col("n_deliveries"), F.lit(0)).cast("long").alias("n_deliveries"),
        "last_delivered_at",
        (n_chunks > 0).alias("delivered"),
    )


# ---------------------------------------------------------------- deliveries

def header_table(lines: DataFrame) -> DataFrame:
    """One row per delivery: its header names and field count."""
    h = lines.where(F.col("line_no") == 1)
    names = F.transform(split_fields(F.col("line")), lambda c: clean_name(c))
    return h.select(*DELIVERY, names.alias("__names")).withColumn("n_expected", F.size("__names"))


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the latest delivery of each (file, chunk).

    The latest time per chunk comes from a map-side-combined aggregation (one
    row per chunk); lines are then kept by a semi-join on it. A delivery can hold
    any number of lines, so tables of deliveries are broadcast here and below:
    a shuffle by delivery would send all lines of one to the same task.
    """
    latest = lines.groupBy(*CHUNK).agg(F.max("delivered_at").alias("delivered_at"))
    return lines.join(F.broadcast(latest), DELIVERY, "left_semi")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their delivery's header."""
    data = lines.where(F.col("line_no") > 1).withColumn("n_fields", field_count(F.col("line")).cast("int"))
    hdr = header_table(lines).select(*DELIVERY, F.col("n_expected").cast("int").alias("n_expected"))
    bad = data.join(F.broadcast(hdr), DELIVERY, "inner").where(F.col("n_fields") != F.col("n_expected"))
    return bad.select("file_name", "chunk_id", "delivered_at", "line_no", "line", "n_fields", "n_expected")


def delivery_log(lines: DataFrame) -> DataFrame:
    """Every delivery with its line counts and whether a later one replaces it."""
    data = lines.where(F.col("line_no") > 1)
    per_line = data.groupBy(*DELIVERY, "line").agg(F.count(F.lit(1)).alias("__k"))
    counts = per_line.groupBy(*DELIVERY).agg(
        F.sum("__k").alias("data_lines"), F.count(F.lit(1)).alias("distinct_lines")
    )
    bad = malformed_lines(lines).groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("malformed"))
    deliveries = lines.select(*DELIVERY).distinct()
    later = F.max("delivered_at").over(Window.partitionBy(*CHUNK))
    deliveries = deliveries.withColumn("superseded", F.col("delivered_at") < later)
    out = deliveries.join(counts, DELIVERY, "left").join(bad, DELIVERY, "left")
    data_lines = F.coalesce(F.col("data_lines"), F.lit(0)).cast("long")
    distinct = F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("long")
    return out.select(
        "file_name", "chunk_id", "delivered_at", data_lines.alias("data_lines"), distinct.alias("distinct_lines"),
        (data_lines - distinct).alias("repeated_lines"),
        F.coalesce(F.col("malformed"), F.lit(0)).cast("long").alias("malformed"),
        "superseded",
    )


# ---------------------------------------------------------------- typed rows

def header_positions(hdr: DataFrame, variables: list[tuple[str, str]]) -> DataFrame:
    """Per delivery, the 1-based header position of each wanted variable (0 if
    absent). Computed once per delivery, not once per line."""
    return hdr.select(
        *DELIVERY, "n_expected", F.xxhash64("__names").alias("__header"),
        *[F.array_position(F.col("__names"), F.lit(v)).cast("int").alias(f"__i_{v}") for v, _ in variables],
    )


def typed_columns(variables: list[tuple[str, str]]) -> list[Column]:
    """Bind each wanted variable by its header position and cast it; absent
    or unparseable cells are null, and so are empty ones and ``NA``."""
    cols = []
    for var, stype in variables:
        cell = F.get(F.col("__cells"), F.col(f"__i_{var}") - 1)  # null before the first
        value = F.when(~cell.isin("", "NA"), cell) if stype == "string" else cell.try_cast(stype)
        cols.append(value.alias(var))
    return cols


def cut_lines(lines: DataFrame) -> DataFrame:
    """Lines bound to their header, with their clean cells, where these are as many
    as its names."""
    lines = lines.withColumn("__cells", clean_cells(F.col("line")))
    return lines.where(F.size("__cells") == F.col("n_expected"))


def parsed_lines(lines: DataFrame, manifest: DataFrame, kind: str, variables: list[tuple[str, str]]) -> DataFrame:
    """Well-formed distinct data lines of one type's latest deliveries, with
    their file's year and type, the header positions of ``variables`` and
    cells. Lines are bound to their header first: equal lines under headers
    in another order are different records."""
    latest = latest_deliveries(with_file_year(lines, manifest.where(F.col("type") == kind)))
    hdr = header_positions(header_table(latest), variables)
    # Lines travel with their header's hash alone; positions are looked up by it afterwards.
    data = latest.where(F.col("line_no") > 1).join(F.broadcast(hdr.select(*DELIVERY, "__header")), DELIVERY, "inner")
    data = data.dropDuplicates(["file_name", "__header", "line"])
    layouts = hdr.drop(*DELIVERY).dropDuplicates(["__header"])
    return cut_lines(data.join(F.broadcast(layouts), ["__header"], "inner"))


def typed_rows(parsed: DataFrame, variables: list[tuple[str, str]]) -> DataFrame:
    """Typed rows of parsed lines, columns in dictionary order."""
    return parsed.select(*typed_columns(variables))


def ingest_type(lines: DataFrame, manifest: DataFrame, dictionary: DataFrame, kind: str) -> DataFrame:
    """Typed rows of the delivered files of type ``kind``."""
    variables = wanted_variables(dictionary)[kind]
    return typed_rows(parsed_lines(lines, manifest, kind, variables), variables)


def delivered_years(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """(type, year) of every manifest file that has lines."""
    files = lines.select("file_name").distinct()
    return with_file_year(files, manifest).select("type", F.col("year").cast("int").alias("year")).distinct()
