"""Keyed summaries: count, sum, mean and the ordered value and time lists.

Lists are built from one array of ``(partition, offset, ts, val)`` structs per
group, sorted once, so ``ts[i]`` always belongs to ``vals[i]`` and both follow
message order whatever order the shuffle delivered them in.  When the input
may hold archive copies of a message, identical structs are adjacent after the
sort and are dropped there, so de-duplication rides on the grouping shuffle
instead of needing one of its own.

Lists grow with the group: a hot key's list lives in one row.  ``count_summary``
gives the same groups without lists, built from partial aggregates that stay
small however hot a key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keytally.functions.windows import window_end
from keytally.schemas import PAYLOAD_TIME_FIELD, SUMMARY_TIME_FORMAT

ITEM_FIELDS = ["partition", "offset", "ts", "val"]

# Totals are kept exact: values may sit near the 64-bit limits, and a key's
# total can leave the BIGINT range even when every value is in it.
EXACT_SUM = "decimal(38,0)"


def exact_sum(val: Column) -> Column:
    return F.sum(val.cast("decimal(20,0)"))


def sum_and_mean(exact: str, count: str) -> list[Column]:
    """``sum`` as BIGINT (null only when the exact total does not fit) and
    ``mean = sum / count`` from the exact total."""
    return [F.col(exact).try_cast("bigint").alias("sum"),
            (F.col(exact).cast("double") / F.col(count)).alias("mean")]


def distinct_sorted(items: Column) -> Column:
    """Drop repeated positions from a sorted item array in one linear pass.

    Copies of a position are identical structs and adjacent after sorting,
    so an item is kept unless the one before it has the same position.
    (``array_distinct`` compares struct elements pairwise.)
    """
    return F.filter(items, lambda x, i: F.when(i == 0, F.lit(True)).otherwise(
        (x["offset"] != F.element_at(items, i)["offset"])
        | (x["partition"] != F.element_at(items, i)["partition"])))


def _group_names(by: Sequence[str], window_seconds: int | None) -> list[str]:
    cols = list(by)
    if window_seconds is None:
        return cols
    return cols[:-1] + ["window_end", cols[-1]] if cols else ["window_end"]


def _group_columns(records: DataFrame, by: Sequence[str], window_seconds: int | None,
                   time_col: str) -> tuple[DataFrame, list[str]]:
    if window_seconds is not None:
        records = records.withColumn("window_end", window_end(time_col, window_seconds))
    return records, _group_names(by, window_seconds)


def sorted_items() -> Column:
    """The group's items as one array sorted by position (then ts, then val)."""
    return F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in ITEM_FIELDS])))


def item_lists(records: DataFrame, window_seconds: int | None = 120,
               by: Sequence[str] = ("topic", "key"), time_col: str = "arrival_ts") -> DataFrame:
    """Per group, the sorted distinct ``(partition, offset, ts, val)`` items.

    Item lists from different batches merge by concatenation followed by
    ``finish_items``; an item seen twice collapses, so merging is idempotent.
    """
    records, group = _group_columns(records, by, window_seconds, time_col)
    return (records.groupBy(*group).agg(sorted_items().alias("_sorted"))
            .select(*group, distinct_sorted(F.col("_sorted")).alias("items")))


def merge_items(item_rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Merge several item lists per group into one sorted distinct list."""
    merged = F.array_sort(F.flatten(F.collect_list("items")))
    return (item_rows.groupBy(*group).agg(merged.alias("_sorted"))
            .select(*group, distinct_sorted(F.col("_sorted")).alias("items")))


def finish_items(item_rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Summary columns from an item list: count, sum, mean, ts, vals."""
    exact = F.aggregate("items", F.lit(0).cast(EXACT_SUM),
                        lambda acc, x: acc + x["val"].cast(EXACT_SUM))
    return (item_rows.withColumn("count", F.size("items").cast("bigint"))
            .withColumn("_exact", exact)
            .select(*group, "count", *sum_and_mean("_exact", "count"),
                    F.col("items.ts").alias("ts"), F.col("items.val").alias("vals")))


def summarize(records: DataFrame, window_seconds: int | None = 120,
              by: Sequence[str] = ("topic", "key"), time_col: str = "arrival_ts",
              distinct_positions: bool = True) -> DataFrame:
    """One row per group and tumbling window with at least one record.

    Columns: the ``by`` columns with ``window_end`` before the last of them
    (no window when ``window_seconds`` is None), then ``count``, ``sum``,
    ``mean = sum / count``, ``ts`` and ``vals`` in ``(partition, offset)``
    order, ties broken by ts text then val, duplicates kept.

    ``distinct_positions`` counts copies of one ``(partition, offset)`` once;
    turn it off for inputs whose repeated rows are all meant to count.
    """
    group = _group_names(by, window_seconds)
    if distinct_positions:
        return finish_items(item_lists(records, window_seconds, by, time_col), group)
    records, group = _group_columns(records, by, window_seconds, time_col)
    agg = records.groupBy(*group).agg(sorted_items().alias("_items"),
                                      F.count(F.lit(1)).alias("count"),
                                      exact_sum(F.col("val")).alias("_exact"))
    return agg.select(*group, "count", *sum_and_mean("_exact", "count"),
                      F.col("_items.ts").alias("ts"), F.col("_items.val").alias("vals"))


def count_summary(records: DataFrame, window_seconds: int | None = 120,
                  by: Sequence[str] = ("topic", "key"),
                  time_col: str = "arrival_ts") -> DataFrame:
    """The summary without lists: ``count``, ``sum`` and ``mean`` per group.

    Expects one row per record (de-duplicate positions first).  Partial
    aggregation before the shuffle keeps a hot key down to one row per task.
    """
    records, group = _group_columns(records, by, window_seconds, time_col)
    return (records.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("count"), exact_sum(F.col("val")).alias("_exact"))
            .select(*group, "count", *sum_and_mean("_exact", "count")))


def summary_label(window_end_col: Column) -> Column:
    """The window end as the summary message writes it, in UTC."""
    return F.date_format(window_end_col, SUMMARY_TIME_FORMAT)


def summary_payload(summaries: DataFrame) -> Column:
    """The six-field summary JSON: count, TIMESTAMP, key, ts, vals, mean.

    A null key is written as JSON null, never omitted; ``sum`` is not part of
    the message.
    """
    return F.to_json(
        F.struct(F.col("count"),
                 summary_label(F.col("window_end")).alias(PAYLOAD_TIME_FIELD),
                 F.col("key"), F.col("ts"), F.col("vals"), F.col("mean")),
        {"ignoreNullFields": "false"})


def encode_summaries(summaries: DataFrame, keep: Sequence[str] = ("topic", "window_end", "key")) -> DataFrame:
    """One keyed JSON summary message per summary row."""
    return summaries.select(*keep, summary_payload(summaries).alias("value"))


# --- message size without building the message ---------------------------------
#
# A compact summary message is
#   {"count":C,"TIMESTAMP":"yyyy-MM-dd HH:mm:ss","key":K,"ts":[T,...],"vals":[V,...],"mean":M}
# and every part but the lists has a fixed or per-group size, while each list
# element adds its own JSON text plus a comma.  Summing those per record gives
# the exact byte size from partial aggregates, so oversized summaries are found
# without materialising a single list.

# Bytes of the field names and punctuation around the six values, with empty lists.
_FIXED_BYTES = len('{"count":,"TIMESTAMP":"","key":,"ts":[],"vals":[],"mean":}')
_LABEL_BYTES = len("yyyy-MM-dd HH:mm:ss")


def json_string_bytes(text: Column) -> Column:
    """UTF-8 byte length of ``text`` as a JSON string, quotes included.

    Only the escapes JSON requires are used and non-ASCII is written raw,
    which is how ``to_json`` writes strings.
    """
    return F.octet_length(F.to_json(F.array(text))) - F.lit(2)


def plain_number_text(x: Column) -> Column:
    """A double in the shortest form that reads back to it, without exponent.

    ``CAST(double AS STRING)`` already gives the shortest digits; only its
    scientific form (below 1e-3 and from 1e7 on) is rewritten as a plain
    decimal, e.g. ``1.25E7`` as ``12500000.0`` and ``1.5E-4`` as ``0.00015``.
    """
    s = x.cast("string")
    pattern = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"

    def part(i: int) -> Column:
        return F.regexp_extract(s, pattern, i)

    sign, lead, frac, exp = part(1), part(2), part(3), part(4).cast("int")
    digits = F.concat(lead, F.when(frac == "0", F.lit("")).otherwise(frac))
    n = F.length(digits)
    int_part = F.rpad(digits, F.greatest(n, exp + 1), "0").substr(F.lit(1), exp + 1)
    frac_part = F.when(n > exp + 1, digits.substr(exp + 2, n)).otherwise(F.lit("0"))
    plain = F.when(exp >= 0, F.concat(sign, int_part, F.lit("."), frac_part)).otherwise(
        F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits))
    return F.when(part(0) == "", s).otherwise(plain)


def record_size_parts(records: DataFrame) -> DataFrame:
    """Per record, the bytes it adds to its summary's ``ts`` and ``vals`` lists."""
    return records.withColumn("_ts_bytes", json_string_bytes(F.col("ts"))) \
                  .withColumn("_val_bytes", F.length(F.col("val").cast("string")))


def summary_size(count: Column, key: Column, ts_bytes: Column, val_bytes: Column,
                 mean: Column) -> Column:
    """Exact byte size of a compact summary message from its parts.

    ``ts_bytes`` and ``val_bytes`` are the summed JSON sizes of the list
    elements; commas between elements are added here.
    """
    commas = F.greatest(count - 1, F.lit(0)) * 2
    key_bytes = F.when(key.isNull(), F.lit(4)).otherwise(json_string_bytes(key))
    return (F.lit(_FIXED_BYTES + _LABEL_BYTES) + F.length(count.cast("string"))
            + key_bytes + ts_bytes + val_bytes + commas
            + F.length(plain_number_text(mean))).cast("bigint")


def sized_summaries(records: DataFrame, window_seconds: int = 3600,
                    by: Sequence[str] = ("topic", "key"),
                    time_col: str = "arrival_ts") -> DataFrame:
    """``count`` and the message size in bytes of every summary, without lists.

    Expects one row per record.  Everything is a partial aggregate, so a hot
    key costs one row per task before the shuffle.
    """
    sized = record_size_parts(records)
    sized, group = _group_columns(sized, by, window_seconds, time_col)
    agg = sized.groupBy(*group).agg(
        F.count(F.lit(1)).alias("count"), exact_sum(F.col("val")).alias("_exact"),
        F.sum("_ts_bytes").alias("_ts_bytes"), F.sum("_val_bytes").alias("_val_bytes"))
    return agg.select(*group, "count", summary_size(
        F.col("count"), F.col("key"), F.col("_ts_bytes"), F.col("_val_bytes"),
        F.col("_exact").cast("double") / F.col("count")).alias("size_bytes"))


def message_bytes(value: Column) -> Column:
    return F.octet_length(value).cast("bigint")


def first_summaries(records: DataFrame, n: int = 20, window_seconds: int = 120,
                    by: Sequence[str] = ("topic", "key"),
                    time_col: str = "arrival_ts") -> DataFrame:
    """The first ``n`` summaries by window end, then topic, then key (UTF-8
    bytes, null key first), with ``rank`` 1..n.

    The order depends only on the group, so the first ``n`` groups are chosen
    from a distinct list of groups, and lists are built for those ``n`` alone.
    The chosen groups are at most ``n`` rows, which is what makes them safe to
    broadcast.
    """
    keyed, group = _group_columns(records, by, window_seconds, time_col)
    order = [F.col("window_end").asc()] + [F.col(c).asc_nulls_first()
                                           for c in group if c != "window_end"]
    chosen = keyed.select(*group).distinct().orderBy(*order).limit(n)
    picked = keyed.join(F.broadcast(chosen), on=[keyed[c].eqNullSafe(chosen[c]) for c in group],
                        how="left_semi")
    summaries = summarize(picked.drop("window_end"), window_seconds, by, time_col)
    ranked = summaries.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *[c for c in summaries.columns])


def top_keys(counts: DataFrame, n: int = 3, within: Sequence[str] = ("topic", "window_end")) -> DataFrame:
    """The ``n`` keys with the largest ``count`` within each group of ``within``.

    Ties go to the smaller key by UTF-8 bytes, and the null key comes after
    all others.  Spark limits each window partition before the shuffle, so a
    window with many keys sends only its candidates.
    """
    w = Window.partitionBy(*within).orderBy(F.col("count").desc(), F.col("key").asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n))
