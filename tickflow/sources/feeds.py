"""Landing-area feeds: CSV and JSON-lines text files to typed common events.

Every line becomes exactly one event row. A line that cannot be read as a
trade or a quote becomes a bad row (partition 'B') holding the raw text, so a
bad line never fails a job. Parsing is made of Spark expressions only -- no
Python runs per line -- and every conversion is a ``try_`` form.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions.parsing import field, parse_date, parse_int, parse_price, parse_timestamp
from tickflow.functions.paths import FEED_FILE_PATH, batch_name
from tickflow.schema import EVENT_COLUMNS, PRICE
from tickflow.sources.stored import hadoop_path
from tickflow.sources.workspace import fresh_folder

MEASURES = ["trade_pr", "trade_size", "bid_pr", "bid_size", "ask_pr", "ask_size"]
COMMON = ["trade_dt", "arrival_tm", "rec_type", "symbol", "event_tm", "event_seq_nb", "exchange"]

# Keys of a JSON feed line, read as text: JSON strings as written, numbers as
# their number text, so prices are converted from text and stay exact.
JSON_FIELDS = T.StructType(
    [
        T.StructField(k, T.StringType())
        for k in [
            "trade_dt", "file_tm", "event_type", "symbol", "event_tm", "event_seq_nb", "exchange",
            "price", "size", "bid_pr", "bid_size", "ask_pr", "ask_size",
        ]
    ]
)


def _below(spark: SparkSession, root: str, path: Column) -> Column:
    """``path``, the address of a file under ``root``, as its path relative to ``root``.

    Spark writes addresses with percent signs for odd characters, but leaves a plus sign alone, and
    with one slash or three after ``file:``.
    """
    folder, files = hadoop_path(spark, root)
    above = re.sub("(?<=:)/+", "/", files.makeQualified(folder).toString())
    plain = F.url_decode(F.replace(F.regexp_replace(path, "(?<=^[A-Za-z0-9]{1,20}:)/+", "/"), F.lit("+"), F.lit("%2B")))
    return F.substr(plain, F.lit(len(above) + 2))


def read_feed_files(spark: SparkSession, root: str, numbered: bool = True) -> DataFrame:
    """Every line of every feed file under ``root`` as (file_path, line_no, line).

    ``file_path`` is relative to ``root`` (for example ``csv/2025-06-02/NYSE/part-000.txt``);
    other files are left out, and so are names that begin with ``_`` or ``.``, which Spark takes
    for unfinished files. A line ends with a line feed, a carriage return or both; an end that
    closes the file starts no further line, and a byte-order mark that opens it is dropped.

    Files are read once, in parallel splits, however large they are. To number the lines, the
    splits are saved with each line's place in its split, and the lines of all earlier splits of
    the file are added: a small table with one row per split, counted without the text. Without
    ``numbered``, ``line_no`` is NULL and nothing is saved.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(root.rstrip("/"))
    rows = raw.select(
        _below(spark, root, F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    ).where(F.col("file_path").rlike(FEED_FILE_PATH))
    if not numbered:
        return rows.select("file_path", F.lit(None).cast("long").alias("line_no"), "line")
    folder = fresh_folder(spark, "lines")
    rows.write.parquet(folder)
    rows = spark.read.schema(rows.schema).parquet(folder)
    splits = rows.groupBy("file_path", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    w = Window.partitionBy("file_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select("file_path", "_start", (F.coalesce(F.sum("_n").over(w), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    # One row per input split: adaptive execution broadcasts it when it is small.
    return rows.join(before, ["file_path", "_start"]).select("file_path", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file in ``root``'s ``csv`` and ``json`` folders with its size: (file_path, bytes).

    A listing by file metadata; no content is read. Spark makes no rows for empty files, so they
    come from the list of names that it has made to plan the scan. ``file_path`` is relative to ``root``.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root.rstrip("/"))
    names = spark.createDataFrame([(name,) for name in files.inputFiles()], "name string")
    names = names.select(_below(spark, root, F.col("name")).alias("file_path")).where(F.col("file_path").rlike("^(csv|json)/"))
    sizes = files.select(_below(spark, root, F.col("_metadata.file_path")).alias("file_path"), "length")
    return names.join(sizes, "file_path", "left").select("file_path", F.coalesce("length", F.lit(0)).alias("bytes"))


def landing_inventory(files: DataFrame, status: DataFrame) -> DataFrame:
    """Per feed batch: its feed files, empty ones among them, misplaced files, bytes to read, and whether it was ingested.

    ``files`` as from ``landing_files``; ``status`` is the current status of each job id.
    """
    feed = F.col("file_path").rlike(FEED_FILE_PATH)
    batches = files.groupBy(batch_name(F.col("file_path")).alias("batch")).agg(
        F.count_if(feed).alias("files"),
        F.count_if(feed & (F.col("bytes") == 0)).alias("empty_files"),
        F.count_if(~feed).alias("other_files"),
        F.coalesce(F.sum(F.when(feed, F.col("bytes"))), F.lit(0)).alias("feed_bytes"),
    )
    current = status.select(F.col("job_id"), F.col("job_status").alias("ingest_status"))
    return batches.join(current, F.concat(F.lit("extract__"), F.col("batch")) == F.col("job_id"), "left").drop("job_id")


def feed_text_scan(lines: DataFrame) -> DataFrame:
    """Lines of feed files only: 'csv/<folder>/NYSE/<name>.txt' or 'json/<folder>/NASDAQ/<name>.txt'."""
    return lines.where(F.col("file_path").rlike(FEED_FILE_PATH)).select("file_path", "line_no", "line")


def _finish(p: DataFrame, raw: Column, is_t: Column, is_q: Column) -> DataFrame:
    """Turn parsed fields (p_* columns) into the 15-column event, bad rows quarantined."""
    common_ok = F.col("p_trade_dt").isNotNull() & F.col("p_arrival_tm").isNotNull() & F.col("p_symbol").isNotNull()
    common_ok = common_ok & F.col("p_event_tm").isNotNull() & F.col("p_event_seq_nb").isNotNull() & F.col("p_exchange").isNotNull()
    t_ok = is_t & F.col("p_trade_pr").isNotNull() & F.col("p_trade_size").isNotNull()
    q_ok = is_q & F.col("p_bid_pr").isNotNull() & F.col("p_bid_size").isNotNull()
    q_ok = q_ok & F.col("p_ask_pr").isNotNull() & F.col("p_ask_size").isNotNull()
    good = F.coalesce(common_ok & (t_ok | q_ok), F.lit(False))
    zero = {"trade_pr": F.lit(0).cast(PRICE), "trade_size": F.lit(0), "bid_pr": F.lit(0).cast(PRICE),
            "bid_size": F.lit(0), "ask_pr": F.lit(0).cast(PRICE), "ask_size": F.lit(0)}
    trade_side = {"trade_pr", "trade_size"}
    cols = []
    for c in COMMON:
        cols.append(F.when(good, F.col(f"p_{c}")).alias(c))
    for c in MEASURES:
        mine = is_t if c in trade_side else is_q
        cols.append(F.when(good, F.when(mine, F.col(f"p_{c}")).otherwise(zero[c])).alias(c))
    cols.append(F.when(good, F.col("p_rec_type")).otherwise(F.lit("B")).alias("partition"))
    cols.append(F.when(good, F.lit("")).otherwise(F.coalesce(raw, F.lit(""))).alias("bad_rec"))
    extra = [c for c in p.columns if not c.startswith("p_")]
    return p.select(*extra, *cols)


def _events(p: DataFrame, keep: list[str]) -> DataFrame:
    """Events of typed fields, after the ``keep`` columns."""
    rec = F.col("p_rec_type")
    out = _finish(p, F.col("p_line"), rec == "T", rec == "Q")
    return out.select(*keep, *EVENT_COLUMNS)


def _csv_fields(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Typed fields (p_* columns) of CSV feed lines, NULL where missing or invalid.

    Split at every comma (no quoting, no trimming); field 2 'T' needs 9 fields, 'Q' needs 11; extra fields are ignored.
    ``keep`` names input columns carried through (for example file_path)."""
    parts = F.split(F.col("line"), ",", -1)
    rec = field(parts, 2)
    is_t, is_q = rec == "T", rec == "Q"
    return lines.select(
        *keep,
        F.col("line").alias("p_line"),
        parse_date(field(parts, 0)).alias("p_trade_dt"),
        parse_timestamp(field(parts, 1)).alias("p_arrival_tm"),
        rec.alias("p_rec_type"),
        field(parts, 3).alias("p_symbol"),
        parse_timestamp(field(parts, 4)).alias("p_event_tm"),
        parse_int(field(parts, 5)).alias("p_event_seq_nb"),
        field(parts, 6).alias("p_exchange"),
        F.when(is_t, parse_price(field(parts, 7))).alias("p_trade_pr"),
        F.when(is_t, parse_int(field(parts, 8))).alias("p_trade_size"),
        F.when(is_q, parse_price(field(parts, 7))).alias("p_bid_pr"),
        F.when(is_q, parse_int(field(parts, 8))).alias("p_bid_size"),
        F.when(is_q, parse_price(field(parts, 9))).alias("p_ask_pr"),
        F.when(is_q, parse_int(field(parts, 10))).alias("p_ask_size"),
    )


def _json_fields(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Typed fields (p_* columns) of JSON feed lines, NULL where missing or invalid.

    A line must be one JSON object; 'event_type' selects the layout; file_tm, event_type, price and size are renamed to
    arrival_tm, rec_type, trade_pr and trade_size. Values may be JSON numbers or
    strings; extra keys and key order do not matter."""
    line = F.col("line")
    # Read as the first of two list elements. The second names the line's hash, so a line that
    # closes the list itself, holds a second object or has trailing text can't bring it along.
    seal = F.xxhash64(line).cast("string")
    listed = F.from_json(
        F.concat(F.lit("["), line, F.lit(',{"seal":"'), seal, F.lit('"}]')),
        T.ArrayType(T.StructType([*JSON_FIELDS.fields, T.StructField("seal", T.StringType())])),
        {"allowSingleQuotes": "false"},
    )
    whole = (F.size(listed) == 2) & (F.get(listed, F.lit(1))["seal"] == seal)
    j = F.when(whole, F.get(listed, F.lit(0)))
    # A variant keeps a price as written; the text fields above turn 0.0005 into 5.0E-4.
    s = lines.select(*keep, line.alias("p_line"), j.alias("j"), F.try_parse_json(line).alias("v"))
    rec = F.col("j.event_type")
    is_t, is_q = rec == "T", rec == "Q"
    price = lambda name: F.coalesce(F.try_variant_get("v", f"$.{name}", "string"), F.col(f"j.{name}"))

    def text(name: str) -> Column:
        """A string or number; an object, a list or a boolean is no value."""
        kind = F.schema_of_variant(F.try_variant_get("v", f"$.{name}", "variant"))
        return F.when(~F.coalesce(kind.rlike("^(OBJECT|ARRAY|BOOLEAN)"), F.lit(False)), F.col(f"j.{name}"))

    return s.select(
        *keep,
        "p_line",
        parse_date(F.col("j.trade_dt")).alias("p_trade_dt"),
        parse_timestamp(F.col("j.file_tm")).alias("p_arrival_tm"),
        rec.alias("p_rec_type"),
        text("symbol").alias("p_symbol"),
        parse_timestamp(F.col("j.event_tm")).alias("p_event_tm"),
        parse_int(F.col("j.event_seq_nb")).alias("p_event_seq_nb"),
        text("exchange").alias("p_exchange"),
        F.when(is_t, parse_price(price("price"))).alias("p_trade_pr"),
        F.when(is_t, parse_int(F.col("j.size"))).alias("p_trade_size"),
        F.when(is_q, parse_price(price("bid_pr"))).alias("p_bid_pr"),
        F.when(is_q, parse_int(F.col("j.bid_size"))).alias("p_bid_size"),
        F.when(is_q, parse_price(price("ask_pr"))).alias("p_ask_pr"),
        F.when(is_q, parse_int(F.col("j.ask_size"))).alias("p_ask_size"),
    )


def parse_csv(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """CSV feed lines to events, one per line; invalid lines become bad rows. ``keep`` names columns carried through."""
    return _events(_csv_fields(lines, keep or []), keep or [])


def parse_json(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """JSON feed lines to events, one per line; invalid lines become bad rows. ``keep`` names columns carried through."""
    return _events(_json_fields(lines, keep or []), keep or [])


def csv_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_path").startswith("csv/"))


def json_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_path").startswith("json/"))


def ingest_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Both feeds parsed and concatenated (every row kept): the staged events of a batch."""
    return parse_csv(csv_lines(lines), keep).unionByName(parse_json(json_lines(lines), keep))


def quarantine(lines: DataFrame) -> DataFrame:
    """The bad lines of both feeds with their location and unchanged text."""
    ev = ingest_lines(lines, keep=["file_path", "line_no"])
    return ev.where(F.col("partition") == "B").select("file_path", "line_no", "bad_rec")


def diagnosis(lines: DataFrame) -> DataFrame:
    """Per batch and field, the bad lines whose first missing or invalid field it is.

    ``rec_type`` stands for lines that cannot be read as a trade or a quote at all.
    """
    fields = _csv_fields(csv_lines(lines), ["file_path"]).unionByName(_json_fields(json_lines(lines), ["file_path"]))

    def first_invalid(names: list[str]) -> Column:
        return F.coalesce(*[F.when(F.col(f"p_{name}").isNull(), name) for name in names])

    shared = [name for name in COMMON if name != "rec_type"]
    failed = (
        F.when(F.col("p_rec_type") == "T", first_invalid([*shared, *MEASURES[:2]]))
        .when(F.col("p_rec_type") == "Q", first_invalid([*shared, *MEASURES[2:]]))
        .otherwise("rec_type")
    )
    found = fields.select(batch_name(F.col("file_path")).alias("batch"), failed.alias("failed_field"))
    return found.dropna(subset=["failed_field"]).groupBy("batch", "failed_field").agg(F.count(F.lit(1)).alias("lines"))


def batch_inventory(lines: DataFrame) -> DataFrame:
    """Distinct feed batches present: '<feed>_<folder>', the feed, the folder as a date."""
    folder = F.split_part(F.col("file_path"), F.lit("/"), F.lit(2))
    feed = F.split_part(F.col("file_path"), F.lit("/"), F.lit(1))
    return (
        lines.select(batch_name(F.col("file_path")).alias("batch"), feed.alias("feed"), folder.alias("_folder"))
        .distinct()
        .select("batch", "feed", F.try_to_date("_folder", "yyyy-MM-dd").alias("folder_date"))
    )


def reconciliation(lines: DataFrame) -> DataFrame:
    """Per batch: lines, and the trade, quote and bad rows ingest makes of them."""
    ev = ingest_lines(lines, keep=["file_path"])
    return ev.groupBy(batch_name(F.col("file_path")).alias("batch")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("partition") == "T").alias("trades"),
        F.count_if(F.col("partition") == "Q").alias("quotes"),
        F.count_if(F.col("partition") == "B").alias("bad"),
    )
