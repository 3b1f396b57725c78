"""Resolves "not modified" revisit records of web archives to the response they stand for.

A crawler that receives "304 Not Modified" stores a revisit record without a
body.  The body is that of the latest earlier full response for the same
canonical URL, provided the validators (entity tag, or else modification date)
do not contradict each other.  The resolved record carries that response's
headers, updated with the headers a 304 answer may change.

The as-of join works in steps, so that one URL with a large part of all records
is never sorted in one task: the latest response within the same minute is
found by a window over ``(url, minute)``; from earlier minutes of the day, and
from earlier days, only each period's last response is carried on.  Bodies are
attached at the end, by record id.

Defined results: a revisit with a NULL URL or time, without an earlier response,
or with contradicting validators is returned unresolved (``response_id`` NULL)
with its own headers; a response at the same instant is not earlier; of several
responses at one instant the highest id counts; repeated revisits are each
resolved; a response stored several times under one id counts once (if its
copies differ, the one with the greatest body and headers); long bodies pass
through unchanged; further columns of the records are ignored; an empty table
gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.llm.tables import WorkTables

# Headers of a 304 answer that replace those of the stored response.
UPDATED_HEADERS = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
_TRACKING = r"(?i)(?<=[?&])(?:utm_[a-z]+|gclid|fbclid|sessionid)=[^&]*&?"


def canonical_url(url: str | Column) -> Column:
    """The URL without scheme, ``www``, default port, fragment, tracking parameters and final slash.

    The host is in lower case and the remaining query parameters are sorted.
    """
    text = F.regexp_replace(F.trim(F.col(url) if isinstance(url, str) else url), "#.*$", "")
    text = F.regexp_replace(text, r"^(?i)https?://(?:www\.)?", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(text, r"^[^/?]*", 0), r":(?:80|443)$", ""))
    rest = F.regexp_replace(F.regexp_extract(text, r"^[^/?]*(.*)$", 1), _TRACKING, "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^?]*", 0), "/+$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"),
                                               lambda part: part != "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(name: str) -> Column:
    """A header's value, whatever the case of its name."""
    return F.get(F.map_values(F.map_filter("headers", lambda key, _: F.lower(key) == name)), F.lit(0))


def _without(headers: Column, names: Column) -> Column:
    return F.map_filter(headers, lambda key, _: ~F.array_contains(names, F.lower(key)))


def _carried(dated: DataFrame, response: Column, within: list[str], period: str) -> DataFrame:
    """For each period, the last response of the earlier periods of the same group."""
    periods = dated.groupBy(*within, period).agg(F.max(response).alias("last"))
    before = Window.partitionBy(*within).orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    return periods.select(*within, period, F.last("last", ignorenulls=True).over(before).alias(f"before_{period}"))


def _spread(key: str, *others: str) -> Column:
    """0 where there is a key; otherwise a hash, so that rows without one don't meet in one task."""
    return F.when(F.col(key).isNull(), F.xxhash64(*others)).otherwise(F.lit(0).cast("long"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Revisits with the response they stand for.

    ``records`` has ``record_id long, type string ('response' or 'revisit'),
    url string, captured timestamp, headers map<string,string>, payload string``.
    Returns ``(record_id, url, captured, response_id, headers, payload)``.
    """
    narrow = records.select(
        F.col("record_id").cast("long").alias("record_id"), "type", canonical_url("url").alias("site"), "captured",
        F.regexp_replace(_header("etag"), "^W/", "").alias("tag"), _header("last-modified").alias("modified"),
    ).withColumns({"day": F.to_date("captured"), "minute": F.date_trunc("minute", "captured")})
    # Written once: the steps below read it three times.
    dated = WorkTables(records.sparkSession, "revisits").write(
        narrow.where("site IS NOT NULL AND captured IS NOT NULL"), "dated")
    response = F.when(F.col("type") == "response",
                      F.struct("captured", F.col("record_id").alias("id"), "tag", "modified"))
    # A range frame that ends before the current instant leaves out responses of the same instant.
    instant = F.unix_micros("captured")
    earlier = Window.partitionBy("site", "minute").orderBy(instant).rangeBetween(Window.unboundedPreceding, -1)
    latest = dated.select("*", F.max(response).over(earlier).alias("same_minute")).where("type = 'revisit'")
    matched = (latest.join(_carried(dated, response, ["site", "day"], "minute"), ["site", "day", "minute"], "left")
               .join(_carried(dated, response, ["site"], "day"), ["site", "day"], "left")
               .withColumn("found", F.coalesce("same_minute", "before_minute", "before_day")))
    agrees = F.coalesce(F.col("tag") == F.col("found.tag"), F.col("modified") == F.col("found.modified"), F.lit(True))
    chosen = (matched.where(agrees & F.col("found").isNotNull())
              .groupBy("record_id", "captured").agg(F.max("found.id").alias("response_id")))
    responses = records.where("type = 'response'").select(F.col("record_id").cast("long").alias("response_id"),
                                                          "payload", F.map_entries("headers").alias("headers"))
    copies = responses.withColumn("spread", _spread("response_id", "payload")).groupBy("response_id", "spread").agg(
        F.max(F.struct("payload", F.array_sort("headers").alias("headers"))).alias("one"))
    stored = copies.select("response_id", "spread", F.map_from_entries("one.headers").alias("stored"), "one.payload")
    own = F.coalesce("headers", F.create_map().cast("map<string,string>"))
    updates = F.map_filter(own, lambda key, _: F.lower(key).isin(*UPDATED_HEADERS))
    replaced = F.transform(F.map_keys(updates), F.lower)
    merged = F.when(F.col("response_id").isNull(), own).otherwise(
        F.map_concat(_without(F.coalesce("stored", F.create_map().cast("map<string,string>")), replaced), updates))
    revisits = records.where("type = 'revisit'").select(
        F.col("record_id").cast("long").alias("record_id"), "url", "captured", "headers")
    return (revisits.join(chosen, ["record_id", "captured"], "left")
            .withColumn("spread", _spread("response_id", "record_id", "captured"))
            .join(stored, ["response_id", "spread"], "left")
            .select("record_id", "url", "captured", "response_id", merged.alias("headers"), "payload"))
