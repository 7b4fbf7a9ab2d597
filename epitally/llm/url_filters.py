"""Point-in-time filtering of web captures against URL blocklists and allowlists.

Dated list entries are converted to validity intervals, and an as-of join finds those that match a
capture's URL and fetch time. Only built-in DataFrame functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    expr,
    inline,
    instr,
    least,
    length,
    lit,
    log2,
    lower,
    min_by,
    sequence,
    size,
    split,
    struct,
    substring_index,
    timestamp_diff,
    timestamp_micros,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

from epitally.functions.columns import text_array
from epitally.llm.addresses import extract_host, is_valid_host, extract_path_segments
from epitally.llm.documents import join_results
from epitally.scaling.joins import skew_aware_join
from epitally.scaling.ordering import with_ordered_window_columns
from epitally.scaling.scratch import checkpoint

# In ascending priority, to break ties between entries with the same rule and timestamp.
_ACTIONS = ("remove", "allow", "block")
# Sentinel for open-ended intervals; later than any real timestamp.
_MAX_TIMESTAMP_MICROS = 1 << 60


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated list entries to the intervals during which each rule blocks or allows.

    An entry has a ``list_name``, a ``pattern`` (a host with an optional path prefix), an
    ``action`` (``block``, ``allow`` or ``remove``), ``listed_at`` and, optionally, ``expires_at``.
    It is valid until it expires or a newer entry for the same list and rule supersedes it. For
    equal timestamps, the priority is ``block``, then ``allow``, then ``remove``. An undated entry
    has no start bound. Entries with an unknown action or an invalid pattern are ignored.
    Timestamps without a time zone are treated as UTC.

    Returns ``list_name``, the canonical ``rule``, ``action``, and the half-open interval from
    ``valid_from`` to ``valid_to``, where null means unbounded.
    """
    bounds = ("valid_from", "valid_to")
    timestamps = {
        bound: when(F.abs(bound) < _MAX_TIMESTAMP_MICROS, timestamp_micros(bound))
        for bound in bounds
    }
    return _build_intervals(entries).withColumns(timestamps)


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``verdict``, ``rule`` and ``list_name`` to captures with a ``url`` and ``fetched_at``.

    A rule matches its host and all subdomains, and whole path segments only. Matching is
    insensitive to case, scheme, user, port, query, percent-encoding, dot segments, Punycode and IP
    address notation. Among the rules active at fetch time, the longest host takes precedence, then
    the longest path; ties go to ``block``, then to the first list by name. See
    :func:`build_validity_intervals` for the schema of ``entries``.

    The verdict is ``blocked``, ``allowed``, ``unlisted``, or ``invalid`` if the URL is null or has
    no valid host. A capture without a fetch time is matched against open-ended intervals. All rows
    are preserved, including duplicates; existing columns with the three names are overwritten.
    """
    classified = _join_verdicts(captures, entries)
    row = col("row")
    for name in ("verdict", "rule", "list_name"):
        row = row.withField(name, col(name))
    return classified.select(row.alias("row")).select("row.*")


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop captures that :func:`classify_captures` marks as blocked; return the rest unchanged."""
    return (
        _join_verdicts(captures, entries).filter("verdict != 'blocked'").select("row.*")
    )


def _join_verdicts(captures: DataFrame, entries: DataFrame) -> DataFrame:
    fetch_time = coalesce(
        _to_epoch_micros(captures, "fetched_at"), lit(_MAX_TIMESTAMP_MICROS - 1)
    )
    join_key = struct(col("url").alias("url"), fetch_time.alias("time"))
    matches = _join_active_rules(
        captures.select(join_key.alias("key")), _build_intervals(entries)
    )
    host_length = instr("rule", "/")
    precedence = struct(
        -host_length, -length("rule"), col("action") != "block", "list_name"
    )
    best_match = min_by(struct("action", "rule", "list_name"), precedence)
    best_matches = (
        matches.groupBy("key").agg(best_match.alias("winner")).select("key", "winner.*")
    )
    verdict = (
        when(col("action") == "block", "blocked")
        .when(col("action") == "allow", "allowed")
        .when(is_valid_host(extract_host(col("row.url"))), "unlisted")
        .otherwise("invalid")
    )
    return join_results(captures, join_key, best_matches).withColumn("verdict", verdict)


def _join_active_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each capture's ``key`` to the intervals that match its URL and fetch time.

    Time is binned at several scales, each 16 times coarser than the last, and each interval is
    binned at the scale that fits its length. A rule's intervals within a list don't overlap, so
    only a few share a bin. This bounds the join fan-out, however often the rule has changed.
    """
    scale = least(4 * ceil(log2(col("valid_to") - col("valid_from")) / 4), lit(60))
    time_bin = expr("explode(sequence(valid_from >> scale, (valid_to - 1) >> scale))")
    binned_intervals = checkpoint(
        intervals.withColumn("scale", scale.cast("int")).withColumn("cell", time_bin)
    )
    rule_scales = checkpoint(
        binned_intervals.groupBy("rule").agg(collect_set("scale").alias("scales"))
    )

    n_labels = size(split(substring_index("rule", "/", 1), r"\."))
    max_depths = rule_scales.agg(
        F.max(n_labels), F.max(size(split("rule", "/")) - 1)
    ).first()
    candidates = _generate_candidate_rules(
        captures, *(depth or 1 for depth in max_depths)
    )
    probes = skew_aware_join(candidates, rule_scales, ["rule"]).withColumn(
        "scale", explode("scales")
    )
    probes = probes.selectExpr("key", "rule", "scale", "key.time >> scale AS cell")
    bin_matches = skew_aware_join(probes, binned_intervals, ["rule", "scale", "cell"])
    return bin_matches.filter("valid_from <= key.time AND key.time < valid_to")


def _generate_candidate_rules(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Generate every ``rule`` that could match each capture, up to the given host and path depth."""
    url, host = col("key.url"), col("host")
    n_labels = least(size(split(host, r"\.")), lit(max_labels))
    domains = expr(
        "transform(sequence(1, n_labels), n -> substring_index(host, '.', -n))"
    )
    domains = when(host.rlike(r"^[0-9.]+$|^\["), array(host)).otherwise(domains)
    depths = sequence(lit(0), least(size("segments"), lit(max_segments)))
    rule = _build_rule_key(col("domain"), F.slice("segments", 1, col("depth")))
    parsed_url = struct(
        extract_host(url).alias("host"), extract_path_segments(url).alias("segments")
    )
    # The inline generator ensures the URL is parsed once, however often later steps reference it.
    return (
        captures.select("key", inline(array(parsed_url)))
        .filter(is_valid_host(host))
        .withColumn("n_labels", n_labels)
        .withColumn("domain", explode(domains))
        .withColumn("depth", explode(depths))
        .select("key", rule.alias("rule"))
    )


def _build_intervals(entries: DataFrame) -> DataFrame:
    pattern = col("pattern")
    actions = text_array(_ACTIONS)
    expiry = lit(_MAX_TIMESTAMP_MICROS)
    if "expires_at" in entries.columns:
        expiry = coalesce(_to_epoch_micros(entries, "expires_at"), expiry)
    priority = array_position(actions, lower(trim("action"))).cast("int")
    entry = struct(priority.alias("strength"), expiry.alias("expiry"))
    host = extract_host(pattern)
    changes = (
        entries.filter((priority > 0) & is_valid_host(host))
        .groupBy(
            "list_name",
            _build_rule_key(host, extract_path_segments(pattern)).alias("rule"),
            coalesce(
                _to_epoch_micros(entries, "listed_at"), lit(-_MAX_TIMESTAMP_MICROS)
            ).alias("valid_from"),
        )
        .agg(F.max(entry).alias("entry"))
    )
    partition_cols = ["list_name", "rule"]
    order_cols = ["valid_from"]
    return (
        with_ordered_window_columns(
            checkpoint(changes), partition_cols, order_cols, following=order_cols
        )
        .select(
            *partition_cols,
            element_at(actions, col("entry.strength")).alias("action"),
            "valid_from",
            least("next_valid_from", "entry.expiry").alias("valid_to"),
        )
        .filter("action != 'remove' AND valid_from < valid_to")
    )


def _to_epoch_micros(df: DataFrame, col_name: str) -> Column:
    if isinstance(df.schema[col_name].dataType, TimestampType):
        return unix_micros(col_name)
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_diff("MICROSECOND", epoch, col(col_name).try_cast("timestamp_ntz"))


def _build_rule_key(host: Column, segments: Column) -> Column:
    return concat(host, lit("/"), array_join(segments, "/"))
