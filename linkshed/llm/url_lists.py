"""Match web captures against the blocklist and allowlist rules in effect at fetch time.

Each list is a change log with these columns:

* ``pattern``: a domain, which also matches its subdomains, with an optional path, which also matches its subpaths.
* ``action``: ``block``, ``allow``, or ``remove`` to delete the pattern from the list.
* ``effective_at`` and ``expires_at``: timestamps, where null means unbounded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    least,
    lit,
    lower,
    regexp_extract,
    replace,
    size,
    sort_array,
    split,
    struct,
    timestamp_micros,
    transform,
    try_url_decode,
    unix_micros,
    when,
)

from linkshed.llm.columns import evaluate_once, temp_column_name, join_lookup
from linkshed.toolkit.joins import skew_safe_lookup_join
from linkshed.toolkit.ordered import OrderedGroups, nearest_non_null
from linkshed.toolkit.workspace import save_with_metrics, stash

# Listed in increasing precedence, to break ties between entries with the same pattern and effective time.
REMOVE, ALLOW, BLOCK = ACTIONS = ("remove", "allow", "block")
# Sentinel for open-ended intervals, in epoch microseconds. It lies beyond the year 9999.
UNBOUNDED_MICROS = 2**58
# Time bucket (cell) sizes grow by a factor of 2**4, so a bucket holds at most 18 intervals per pattern.
CELL_STEP_BITS = 4
# An optional scheme and user, the host, an optional port, and the path.
URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*)"
PARENT_SEGMENT = ".."


def apply_url_rules(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    fetched_at_col: str = "fetched_at",
) -> DataFrame:
    """Add the ``pattern``, ``action``, ``valid_from`` and ``valid_until`` in effect at fetch time, and a ``kept`` flag.

    If several active patterns match, the longest domain takes precedence, then the longest path. A capture is kept
    unless that rule blocks it. Scheme, port, query and host case are ignored. A null or empty URL matches nothing,
    and a capture with a null timestamp matches only rules with no end time. Duplicate rows get identical results.
    An empty list keeps every capture, and empty input returns an empty DataFrame.
    """
    intervals, *depths = save_with_metrics(
        stash, _build_intervals(entries), "collect_set(labels)", "collect_set(segments)"
    )
    fetch_time = least(
        _to_epoch_micros(fetched_at_col, UNBOUNDED_MICROS), lit(UNBOUNDED_MICROS - 1)
    )
    capture_key = struct(col(url_col).alias("url"), fetch_time.alias("time"))
    candidates = _candidate_patterns(
        captures.select(capture_key.alias("capture")).distinct(), *depths
    )

    rule = struct("labels", "segments", "pattern", "action", *_validity_columns())
    best_matches = (
        _join_as_of(candidates, intervals)
        .groupBy("capture")
        .agg(F.max(rule).alias("listing"))
    )
    match_col = temp_column_name()
    rule_columns = {
        name: col(match_col).listing[name]
        for name in ("pattern", "action", "valid_from", "valid_until")
    }
    is_allowed = ~rule_columns["action"].eqNullSafe(BLOCK)
    return (
        join_lookup(captures, capture_key, best_matches, match_col)
        .withColumns(rule_columns | {"kept": is_allowed})
        .drop(match_col)
    )


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each rule's ``pattern``, ``action``, ``valid_from`` and exclusive ``valid_until``. Open bounds are null.

    An entry is valid until it expires or the next entry for its pattern takes effect. Ties on effective time are
    broken by strictest action, then latest expiry. Entries without a domain or a known action are ignored.
    """
    return _build_intervals(entries).select("pattern", "action", *_validity_columns())


def host_labels(url: Column | str) -> Column:
    """Split a URL's hostname into lowercase labels."""
    return array_remove(split(lower(regexp_extract(url, URL_PATTERN, 1)), r"\."), "")


def path_segments(url: Column | str) -> Column:
    """Split a URL's path into percent-decoded segments, resolving ``.`` and ``..``."""
    raw_path = regexp_extract(url, URL_PATTERN, 2)
    decoded = coalesce(
        try_url_decode(replace(raw_path, lit("+"), lit("%2B"))), raw_path
    )
    parts = array_remove(array_remove(split(decoded, "/"), ""), ".")
    return evaluate_once(
        parts,
        lambda parts: when(
            array_contains(parts, PARENT_SEGMENT), _resolve_parent_segments(parts)
        ).otherwise(parts),
    )


def _resolve_parent_segments(parts: Column) -> Column:
    """Resolve ``..`` segments, keeping a named segment only if no later segment enters or leaves its depth."""
    indexed = transform(
        parts, lambda part, i: struct(i.alias("place"), part.alias("part"))
    )
    names = F.filter(indexed, lambda s: s.part != PARENT_SEGMENT)
    parents = F.filter(indexed, lambda s: s.part == PARENT_SEGMENT)
    pushes = transform(
        names,
        lambda s, i: struct((2 * i - s.place + 1).alias("depth"), s.alias("step")),
    )
    pops = transform(
        parents, lambda s, i: struct((s.place - 2 * i).alias("depth"), s.alias("step"))
    )

    def select_last_per_depth(steps: Column) -> Column:
        return F.filter(
            steps, lambda step, i: ~get(steps, i + 1).depth.eqNullSafe(step.depth)
        ).step.part

    return array_remove(
        evaluate_once(sort_array(concat(pushes, pops)), select_last_per_depth),
        PARENT_SEGMENT,
    )


def _build_intervals(entries: DataFrame) -> DataFrame:
    parsed = entries.select(
        host_labels("pattern").alias("host"),
        path_segments("pattern").alias("path"),
        "action",
        array_position(lit(list(ACTIONS)), col("action")).alias("strictness"),
        _to_epoch_micros("effective_at", -UNBOUNDED_MICROS).alias("start"),
        _to_epoch_micros("expires_at", UNBOUNDED_MICROS).alias("expiry"),
    ).filter("size(host) > 0 AND strictness > 0")
    depth_columns = {"labels": size("host"), "segments": size("path")}
    normalized = parsed.withColumns(
        {"pattern": _pattern("host", "path"), **depth_columns}
    ).drop("host", "path")
    return (
        OrderedGroups.of(normalized, ["pattern"], ["start", "strictness", "expiry"])
        .after(next_start=nearest_non_null("start"))
        .rows()
        .selectExpr(
            "pattern",
            "labels",
            "segments",
            "action",
            "start",
            "least(expiry, next_start) AS end",
        )
        .filter((col("start") < col("end")) & (col("action") != REMOVE))
    )


def _candidate_patterns(
    captures: DataFrame, label_counts: list[int], segment_counts: list[int]
) -> DataFrame:
    """Explode each capture into the patterns that could match it, for the given host label and path segment counts."""

    def explode_depths(depths: list[int], parts_col: str) -> Column:
        return explode(
            F.filter(
                lit(sorted(depths)).cast("array<int>"),
                lambda depth: depth <= size(parts_col),
            )
        )

    return (
        captures.withColumns(
            {"host": host_labels("capture.url"), "path": path_segments("capture.url")}
        )
        .withColumn("labels", explode_depths(label_counts, "host"))
        .withColumn("segments", explode_depths(segment_counts, "path"))
        .withColumn(
            "pattern",
            _pattern(
                expr("slice(host, -labels, labels)"), expr("slice(path, 1, segments)")
            ),
        )
        .select("capture", "pattern")
    )


def _join_as_of(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each candidate pattern to the validity interval that contains its capture time.

    This is a bucketed range join. Each interval overlaps one or two time buckets sized to its length, and a candidate
    probes one bucket of each size its pattern uses. This limits join fan-out for hot domains and long rule histories.
    """
    bits_expr = (
        f"int(ceil(length(bin(end - start - 1)) / {CELL_STEP_BITS})) * {CELL_STEP_BITS}"
    )
    buckets_expr = (
        "explode(sequence(shiftright(start, bits), shiftright(end - 1, bits)))"
    )
    sized_intervals = intervals.withColumn("bits", expr(bits_expr))
    bucket_sizes = sized_intervals.groupBy("pattern").agg(
        collect_set("bits").alias("sizes")
    )
    return (
        skew_safe_lookup_join(candidates, bucket_sizes, ["pattern"])
        .selectExpr("capture", "pattern", "explode(sizes) AS bits")
        .withColumn("cell", expr("shiftright(capture.time, bits)"))
        .join(
            sized_intervals.withColumn("cell", expr(buckets_expr)),
            ["pattern", "bits", "cell"],
        )
        .filter("start <= capture.time AND capture.time < end")
    )


def _pattern(host: Column | str, path: Column | str) -> Column:
    return concat_ws("/", array_join(host, "."), path)


def _to_epoch_micros(col_name: str, default: int) -> Column:
    return coalesce(unix_micros(col(col_name).cast("timestamp")), lit(default))


def _validity_columns() -> list[Column]:
    aliases = {"start": "valid_from", "end": "valid_until"}
    return [
        when(F.abs(bound) < UNBOUNDED_MICROS, timestamp_micros(bound)).alias(name)
        for bound, name in aliases.items()
    ]
