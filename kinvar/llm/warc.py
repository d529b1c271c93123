"""Write web pages as WARC archives and read archives back in parallel.

A reader that starts in the middle of an archive finds records by their version line, but a
page can hold that line too.  So every task reports where it saw the line and where the
record that would begin there says that it ends.  Per archive, these links are followed
from the start of the file by pointer jumping, which doubles the distance covered with
each round, and only what the chain reaches is a record.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinvar.llm.common import stored, text_of

VERSION_LINE = "WARC/1.1\r\n"
END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_NAME = "urn:page:"

RECORDS = ("file string, offset long, length long, page_id long, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, intact boolean")


def base32_sha1(value: Column) -> Column:
    """The SHA-1 of a text in base32: forty bits at a time, from hexadecimal by way of base 32 digits."""
    digest = F.sha1(value)
    parts = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html", captured_at: str = "1970-01-01T00:00:00Z",
                   least_shared_bytes: int = 0) -> None:
    """Write one record per page to archives in the new folder ``path``.

    Of pages with equal content of at least ``least_shared_bytes`` bytes, the one with the
    largest id is written in full and the others as revisits of it.  A NULL page is written as
    an empty one.  Other columns are ignored.
    """
    page = pages.select(
        F.col(id_column).alias("page_id"), F.regexp_replace(text_of(url_column), r"[\r\n]+", "%0A").alias("url"),
        text_of(html_column).alias("html"))
    digested = page.withColumn("digest", base32_sha1(F.col("html"))).withColumn("bytes", F.octet_length("html"))
    # The pages that others revisit are stored first, so Spark knows their true size when it plans the join.
    shared = stored(
        digested.where(F.col("bytes") >= least_shared_bytes)
        .groupBy(F.col("digest").alias("shared_digest")).agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n"), "warc-shared")
    records = digested.join(shared, F.col("digest") == F.col("shared_digest"), "left").withColumn(
        "revisit", F.coalesce((F.col("bytes") >= least_shared_bytes) & (F.col("page_id") < F.col("original")), F.lit(False)))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes"), F.lit(END))
    name = F.concat(F.lit(f"<{RECORD_NAME}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">\r\n"))
    revisit = F.when(F.col("revisit"), F.concat(
        F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: <{RECORD_NAME}"), F.col("original"), F.lit(">\r\n")))
    body_bytes = F.octet_length(http) + F.when(F.col("revisit"), F.lit(0)).otherwise(F.col("bytes"))
    record = F.concat(
        F.lit(f"{VERSION_LINE}WARC-Type: "), F.when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "), name, F.lit("WARC-Target-URI: "), F.col("url"),
        F.lit(f"\r\nWARC-Date: {captured_at}\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\n"),
        F.coalesce(revisit, F.lit("")),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), body_bytes, F.lit(END),
        http, F.when(F.col("revisit"), F.lit("")).otherwise(F.col("html")))
    records.select(record.alias("value")).write.option("lineSep", END).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in a folder.

    ``offset`` and ``length`` say where the record lies in ``file``.  ``payload_digest`` is made
    from the bytes read, for revisits it is the one they name; ``intact`` says whether it is the
    one the record was written with.  A page that itself holds whole valid records is not
    digested again: it keeps the digest it was written with, and ``intact`` is NULL.
    """
    chunks = spark.read.option("lineSep", VERSION_LINE).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("turn"), "value")
    head_end, http_end = F.expr(f"locate('{_sql(END)}', value)"), F.expr(f"locate('{_sql(END)}', value, head_end + 4)")
    split = chunks.withColumn("head_end", head_end).withColumn("http_end", http_end).select(
        "*", F.expr("left(value, greatest(head_end - 1, 0))").alias("head"),
        F.expr("substring(value, head_end + 4, greatest(http_end - head_end - 4, 0))").alias("http"))

    def field(source: str, name: str, pattern: str) -> Column:
        return F.regexp_extract(source, rf"(?im)^{name}:[ \t]*{pattern}", 1)

    seen = split.select(
        "file", "block", "turn", F.octet_length("value").alias("bytes"),
        (F.octet_length("head") + len(END)).alias("head_bytes"),
        field("head", "Content-Length", r"(\d+)").try_cast("long").alias("body_bytes"),
        field("head", "WARC-Type", r"(\S+)").alias("record_type"),
        field("head", "WARC-Record-ID", rf"<{RECORD_NAME}(-?\d+)>").try_cast("long").alias("page_id"),
        field("head", "WARC-Refers-To", rf"<{RECORD_NAME}(-?\d+)>").try_cast("long").alias("refers_to"),
        field("head", "WARC-Payload-Digest", r"sha1:(\S+)").alias("named_digest"),
        field("http", "Content-Length", r"(\d+)").try_cast("long").alias("payload_bytes"),
        base32_sha1(F.expr("substring(value, http_end + 4, greatest(length(value) - http_end - 7, 0))")).alias("own_digest"),
        "value")
    # Text that is not one whole record travels on, to be put together again.
    whole = F.coalesce((F.col("bytes") == F.col("head_bytes") + F.col("body_bytes") + len(END))
                       & (F.col("own_digest") == F.col("named_digest")), F.lit(False))
    return seen.withColumn("value", F.when(~whole, F.col("value"))).groupBy("file").applyInPandas(_chained, RECORDS)


def _sql(text: str) -> str:
    return text.replace("\r", "\\r").replace("\n", "\\n")


def reachable(successors: np.ndarray, start: int) -> np.ndarray:
    """Which nodes a chain visits from ``start``; the last node is the end and follows itself."""
    reached = np.zeros(len(successors), bool)
    reached[start] = True
    jump = successors
    while True:
        further = reached.copy()
        further[jump[reached]] = True
        if (further == reached).all() and (jump == jump[jump]).all():
            return reached
        reached, jump = further, jump[jump]


def _chained(seen: pd.DataFrame) -> pd.DataFrame:
    """The records of one archive, out of what lies between its version lines."""
    seen = seen.sort_values(["block", "turn"]).reset_index(drop=True)
    line = len(VERSION_LINE)
    starts = np.concatenate([[0], np.cumsum(seen["bytes"].to_numpy() + line)])  # each chunk's first byte
    ends = starts[:-1] + seen["head_bytes"].to_numpy() + seen["body_bytes"].fillna(-1 << 40).to_numpy() + len(END) + line
    found = np.searchsorted(starts, ends)
    last = len(seen)
    found = np.where((found <= last) & (starts[np.minimum(found, last)] == ends), found, last)
    # The text before the first version line is no record; an archive that starts otherwise has none.
    first = 1 if last > 1 and not seen["bytes"][0] else last
    at = np.flatnonzero(reachable(np.append(found, last).astype(np.int64), first)[:-1])
    records = seen.iloc[at].copy()
    records["offset"], records["length"] = starts[at] - line, ends[at] - starts[at]
    unread = []
    for row in records.index[found[at] > at + 1]:
        parts = seen["value"].iloc[row:found[row]].tolist()
        if not all(isinstance(part, str) for part in parts):
            unread.append(row)
        else:
            body = VERSION_LINE.join(parts).encode()
            payload = body[:-len(END)].split(END.encode(), 2)[-1]
            records.loc[row, "own_digest"] = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = records["record_type"] == "revisit"
    records["payload_digest"] = records["named_digest"].where(revisit, records["own_digest"])
    records["intact"] = (records["payload_digest"] == records["named_digest"]).astype(object)
    records.loc[unread, "payload_digest"] = records["named_digest"]
    records.loc[unread, "intact"] = None
    return records[[field.split()[0] for field in RECORDS.split(", ")]]
