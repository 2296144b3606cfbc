"""Web pages in WARC archives, written and read back by Spark on any file system.

Pages with equal payloads are stored once: the one with the smallest id is a
``response``, the others are ``revisit`` records that refer to it.

Reading splits an archive at every occurrence of the format's magic line, which
may also stand inside a payload. Each piece is a candidate record that names its
successor: its own offset plus the lengths of its header and content. Candidates
that lead to the next one form runs. Pointer jumping from the start of every file
then marks the runs that the chain reaches, doubling the jump in each round; all
other candidates are payload and go back into the record around them. Files can be split over tasks, as pieces carry
their order and lengths, and offsets are running sums of these.

Null payloads are archived as empty ones. Offsets are those of uncompressed data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.expressions import bind
from cohortlens.llm.scratch import stored
from cohortlens.sources.storage import cut_lineage

MAGIC = "WARC/1.1\r\n"
_BREAK = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"  # of numbers to base 32


def _base32(sha1: Column) -> Column:
    """Upper-case base32 of a SHA-1 in hex digits, 15 of which are 12 characters."""

    def part(at: int, n: int) -> Column:
        return F.lpad(F.conv(F.substring(sha1, at, n), 16, 32), n * 4 // 5, "0")

    return F.translate(F.concat(part(1, 15), part(16, 15), part(31, 10)), _DIGITS, _BASE32)


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1."""
    return bind(F.sha1(payload), _base32)


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 0,
    compression: str = "gzip",
) -> str:
    """Write one record per page to new archives under ``path``; returns the path."""
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.regexp_replace(F.coalesce(url_col, F.lit("")), r"[\r\n]+", "").alias("url"), payload.alias("payload")
    ).withColumns({"digest": F.unhex(F.sha1("payload")), "bytes": F.octet_length("payload")})
    firsts = rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(F.min("id").alias("first"))
    known = rows.join(firsts, "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("id"), F.lit(False))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32(F.hex("digest")))),
        line("WARC-Payload-Length", F.col("bytes").cast("string")),
        F.when(revisit, line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(revisit, "0").otherwise(F.col("bytes").cast("string"))),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("payload")),
    )
    known.select(record.alias("value")).write.option("lineSep", _BREAK).option("compression", compression).text(path)
    return path


def _content(record: str) -> Column:
    """The bytes between a record's header and the break that ends it."""
    size = F.octet_length(record)
    return bind(
        F.octet_length(F.substring_index(record, _BREAK, 1)),
        lambda head: F.substring(F.col(record).cast("binary"), head + len(_BREAK) + 1, size - head - 2 * len(_BREAK)),
    )


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text between magic lines, numbered in the order of each file.

    Another read may split the files in another way and give other numbers; what
    stays the same is a piece's offset.
    """
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("piece"),
        "value",
    )


def _with_offsets(pieces: DataFrame) -> DataFrame:
    """Add the offset ``at`` of the magic line before each piece, from the pieces' ``bytes``."""
    order = Window.partitionBy("file").orderBy("block", "piece")
    before = F.sum(F.col("bytes") + len(MAGIC)).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return pieces.withColumn("at", before - len(MAGIC)).where("at IS NOT NULL")  # what stands before the first magic is no record


def _reached_runs(runs: DataFrame) -> DataFrame:
    """Runs (``file``, ``run``) that the chain of successors ``next`` reaches from those marked ``hit``.

    After k rounds all runs within 2^k steps are known and every pointer leads 2^k steps on.
    """
    while runs.where("hit AND next IS NOT NULL").limit(1).count():
        beyond = runs.select("file", F.col("run").alias("next"), F.col("next").alias("further"))
        struck = runs.where("hit AND next IS NOT NULL").select("file", F.col("next").alias("run"), F.lit(True).alias("struck")).distinct()
        runs = cut_lineage(
            runs.join(beyond, ["file", "next"], "left")
            .join(struck, ["file", "run"], "left")
            .select("file", "run", F.col("further").alias("next"), (F.col("hit") | F.coalesce("struck", F.lit(False))).alias("hit"))
        )
    return runs.where("hit").select("file", "run")


def reachable(candidates: DataFrame) -> DataFrame:
    """Offsets (``file``, ``at``) that the chain of successors ``to`` reaches from offset zero.

    Most candidates lead to the one right behind them. A run of these is reached from the place
    where the chain enters it to its end, so only the pointers that lead from run to run are followed.
    """
    order = Window.partitionBy("file").orderBy("at")
    ends = ~F.coalesce(F.lead("at").over(order) == F.col("to"), F.lit(False))
    run = F.count(F.when(F.col("ends"), 1)).over(order.rowsBetween(Window.unboundedPreceding, -1))
    nodes = cut_lineage(candidates.select("file", "at", "to", ends.alias("ends")).withColumn("run", run))
    start = nodes.where("at = 0").select("file", "run", F.col("at").alias("entry"))
    entered = nodes.select("file", F.col("at").alias("to"), F.col("run").alias("next"))
    jumps = cut_lineage(
        nodes.where("ends")
        .join(entered, ["file", "to"], "left")
        .join(start, ["file", "run"], "left")
        .select("file", "run", "to", "next", F.col("entry").isNotNull().alias("hit"))
    )
    reached = _reached_runs(jumps.select("file", "run", "next", "hit"))
    landed = jumps.where("next IS NOT NULL").join(reached, ["file", "run"], "left_semi")
    entries = start.union(landed.select("file", "next", "to")).groupBy("file", "run").agg(F.min("entry").alias("entry"))
    return nodes.join(entries, ["file", "run"]).where("at >= entry").select("file", "at")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives: its offset, header fields, and its content's length and digest.

    ``payload_bytes`` and ``payload_digest`` are those of the content as read for
    responses, and of the page that it refers to for revisits.
    """
    head = F.substring_index("value", _BREAK, 1)
    measured = _pieces(spark, path).withColumns({"head": head, "bytes": F.octet_length("value").cast("long")})

    def fields(of: Column) -> dict[str, Column]:
        def get(name: str, value: str) -> Column:
            return F.nullif(F.regexp_extract(of, rf"(?imd)^{name}: *{value}", 1), F.lit(""))

        return {
            "record_type": get("WARC-Type", r"(\w+)"),
            "page_id": get("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long"),
            "refers_to": get("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("long"),
            "url": get("WARC-Target-URI", r"([^\r\n]*)"),
            "stated_digest": get("WARC-Payload-Digest", r"sha1:(\w+)"),
            "stated_bytes": get("WARC-Payload-Length", r"(\d+)").cast("long"),
            "length": get("Content-Length", r"(\d+)").cast("long"),
        }

    header_bytes = F.octet_length("head") + len(_BREAK)
    parsed = measured.withColumns(fields(F.col("head"))).withColumn("span", header_bytes + F.col("length") + len(_BREAK))
    whole = F.coalesce(F.col("span") == F.col("bytes"), F.lit(False))
    parts = cut_lineage(
        parsed.withColumns(
            {"whole": whole, "digest": F.when(whole & (F.col("record_type") != "revisit"), base32_sha1(_content("value")))}
        ).drop("value", "head")
    )
    placed = _with_offsets(parts)
    placed = placed.withColumn("to", F.col("at") + len(MAGIC) + F.col("span"))
    chain = reachable(placed).withColumn("real", F.lit(True))
    marked = cut_lineage(placed.join(chain, ["file", "at"], "left"))
    records = marked.where("real")
    if records.where(~F.col("whole")).limit(1).count():
        records = _with_split_contents(spark, path, marked)
    revisit = F.col("record_type") == "revisit"
    return records.select(
        F.col("file"),
        F.col("at").alias("offset"),
        "page_id",
        "url",
        "record_type",
        "refers_to",
        F.when(revisit, F.col("stated_bytes")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.col("digest")).alias("payload_digest"),
    )


def _with_split_contents(spark: SparkSession, path: str, marked: DataFrame) -> DataFrame:
    """Digest the records whose payload holds magic lines, from the pieces that follow them.

    The files with such records are read once more and stored, and pieces are found by their
    offsets, so executors may come and go between the two reads.
    """
    order = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    owned = marked.withColumns(
        {
            "owner": F.last(F.when(F.col("real"), F.col("at")), ignorenulls=True).over(order),
            "owner_whole": F.last(F.when(F.col("real"), F.col("whole")), ignorenulls=True).over(order),
        }
    )
    wanted = owned.where(~F.col("owner_whole")).select("file", "at", "owner")
    pieces = stored(_pieces(spark, path).join(wanted.select("file").distinct(), "file", "left_semi"), "archive_pieces")
    lengths = pieces.select("file", "block", "piece", F.octet_length("value").cast("long").alias("bytes"))
    joined = (
        pieces.join(_with_offsets(lengths).join(wanted, ["file", "at"]), ["file", "block", "piece"])
        .groupBy("file", F.col("owner").alias("at"))
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "value"))), lambda p: p["value"]), MAGIC).alias("record"))
    )
    digests = joined.select("file", "at", base32_sha1(_content("record")).alias("joined_digest"))
    return marked.where("real").join(digests, ["file", "at"], "left").withColumn("digest", F.coalesce("joined_digest", "digest"))
