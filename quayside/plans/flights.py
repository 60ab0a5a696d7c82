"""Aircraft telemetry: raw topic records -> clean state vectors -> state, speed, enrichment,
features.

Topic records are ``key, value, timestamp, partition, offset``; ``(partition, offset)``
identifies a record and offsets rise with arrival inside a partition. The raw value of a
state record is a JSON position array; flights are JSON objects; the registry is a
changelog whose null value deletes its key.

Every job here is a DataFrame function, usable on a replayed topic dump (batch) and, where
Spark's streaming operators allow, on a stream (see ``quayside.streaming``). Payloads are
parsed once into ``VARIANT`` and read with typed, type-checked paths.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import json as J
from quayside.functions.codes import category_label
from quayside.functions.text import trim_whitespace
from quayside.functions.time import iso_weekday, utc_hour
from quayside.operators import windows as W
from quayside.operators.dedup import keep_greatest
from quayside.operators.joins import as_of_join, interval_join, validity_intervals
from quayside.operators.stream_time import DEFAULT_OFFSET_BUCKET, prior_max
from quayside.sources.storage import checkpoint_root
from quayside.sources.tables import ddl_schema, read_table

UNKNOWN = "Unknown"
TOPIC_COLUMNS = ["key", "value", "timestamp", "partition", "offset"]

CLEAN_FIELDS = ["icao24", "callsign", "origin_country", "last_contact", "longitude", "latitude",
                "vertical_rate", "geo_altitude", "velocity", "on_ground", "category"]
CLEAN_COLUMNS = ["partition", "offset", "key", *CLEAN_FIELDS]

# Slots of the position array that are read: slot -> (field, JSON type, null allowed).
STATE_SLOTS = {
    0: ("icao24", "string", False),
    1: ("callsign", "string", True),
    2: ("origin_country", "string", False),
    4: ("last_contact", "number", False),
    5: ("longitude", "number", False),
    6: ("latitude", "number", False),
    8: ("on_ground", "boolean", False),
    9: ("velocity", "number", True),
    11: ("vertical_rate", "number", False),
    13: ("geo_altitude", "number", False),
    17: ("category", "number", True),
}
MIN_STATE_SLOTS = 14
VALUE_TYPES = {"string": "string", "number": "double", "boolean": "boolean"}


def _kind_ok(kind: Column, json_type: str) -> Column:
    if json_type == "string":
        return kind == "STRING"
    if json_type == "boolean":
        return kind == "BOOLEAN"
    return J.kind_is_number(kind)


# --------------------------------------------------------------------------------------
# Cleaning
# --------------------------------------------------------------------------------------

CONTRACT_DEFAULTS = {11: 0.0, 13: -1.0}


def state_slots(raw: DataFrame, contract_defaults: bool = False) -> DataFrame:
    """Raw state records with their parsed value, the type of every slot that is read, and ``_usable``: whether all are as required."""
    parsed = J.with_parsed(raw, "value", "_v", [c for c in TOPIC_COLUMNS if c != "value"])
    # The slot types are computed once per record, behind a second generator for the
    # same reason as the parse (the filter below reads each of them several times).
    slot_kinds = F.struct(F.col("_v"), *[J.json_kind("_v", f"$[{i}]").alias(f"_k{i}") for i in STATE_SLOTS])
    kinds = parsed.select(*[c for c in TOPIC_COLUMNS if c != "value"], F.inline(F.array(slot_kinds)))
    # Path $[13] exists only in an array of at least 14 elements (an object or a scalar has
    # no index paths), so this one test covers "is an array" and "is long enough".
    ok = F.col(f"_k{MIN_STATE_SLOTS - 1}").isNotNull()
    defaulted = CONTRACT_DEFAULTS if contract_defaults else {}
    for i, (_, json_type, nullable) in STATE_SLOTS.items():
        kind = F.col(f"_k{i}")
        is_null = kind.isNull() | (kind == "VOID")
        ok = ok & (is_null | _kind_ok(kind, json_type))
        if not nullable and i not in defaulted:
            ok = ok & ~is_null
    return kinds.withColumn("_usable", F.coalesce(ok, F.lit(False)))


def clean_state_vectors(raw: DataFrame, keep_timestamp: bool = False, contract_defaults: bool = False) -> DataFrame:
    """Typed state vectors from raw position arrays; unusable records are dropped.

    Dropped: not a JSON array, fewer than 14 slots, a read slot of the wrong JSON type, or
    a null in a required slot. Callsign is trimmed of spaces, tabs and line breaks (null
    gives ``UNKNOWN``), velocity null gives 0.0, last contact drops its fraction, and the
    emitter category code becomes its label. With ``contract_defaults`` a null vertical
    rate or altitude takes the clean contract's default (0.0, -1.0) instead of dropping
    the record.
    """
    kept = state_slots(raw, contract_defaults).where("_usable")
    defaulted = CONTRACT_DEFAULTS if contract_defaults else {}
    extra = ["timestamp"] if keep_timestamp else []
    # Behind a generator each value is read once, and the reads stay out of the output's generated
    # code: together they make one method so long that the JVM never compiles it.
    values = F.struct(*[F.variant_get("_v", f"$[{i}]", VALUE_TYPES[json_type]).alias(name)
                        for i, (name, json_type, _) in STATE_SLOTS.items()])
    return kept.select("partition", "offset", "key", *extra, F.inline(F.array(values))).select(
        "partition", "offset", "key", *extra,
        "icao24",
        F.coalesce(trim_whitespace("callsign"), F.lit("UNKNOWN")).alias("callsign"),
        "origin_country",
        F.col("last_contact").cast("bigint").alias("last_contact"),
        "longitude",
        "latitude",
        F.coalesce("vertical_rate", F.lit(defaulted.get(11))).alias("vertical_rate"),
        F.coalesce("geo_altitude", F.lit(defaulted.get(13))).alias("geo_altitude"),
        F.coalesce("velocity", F.lit(0.0)).alias("velocity"),
        "on_ground",
        category_label(F.col("category").cast("bigint")).alias("category"),
    )


def clean_topic_value(clean: DataFrame) -> DataFrame:
    """Clean records as topic messages: the aircraft key and the JSON of the clean fields
    (nulls written out)."""
    return clean.select("key", F.to_json(F.struct(*CLEAN_FIELDS), {"ignoreNullFields": "false"}).alias("value"))


def explode_state_responses(raw: DataFrame) -> DataFrame:
    """Split landed poll responses into one keyed record per state array.

    A response ``{"states": [[...], [...]]}`` gives one record per inner array; a response
    wrapping a single array, ``{"states": [...]}``, and a bare array give one record. The
    key is the array's first slot (the aircraft address) and the value the array as JSON.
    """
    v = J.parse_json("value")
    listed = J.json_kind(v, "$.states").startswith("ARRAY")
    nested = J.json_kind(v, "$.states[0]").startswith("ARRAY")
    arrays = (F.when(listed & nested, F.variant_get(v, "$.states", "array<variant>"))
               .when(listed, F.array(F.variant_get(v, "$.states", "variant")))
               .when(J.is_array(v), F.array(v)))
    exploded = raw.select("partition", "offset", "timestamp", F.posexplode(arrays).alias("index", "_a"))
    return exploded.select("partition", "offset", "index", "timestamp",
                           F.when(J.json_kind("_a", "$[0]") == "STRING", F.variant_get("_a", "$[0]", "string")).alias("key"),
                           F.to_json("_a").alias("value"))


def explode_flight_responses(raw: DataFrame) -> DataFrame:
    """Split landed flight-poll responses (a JSON array of flight objects) into one record
    per flight with a non-empty ``icao24``, keyed by it; the value is the flight as JSON."""
    flights_ = raw.select("partition", "offset", "timestamp",
                          F.posexplode(F.try_variant_get(J.parse_json("value"), "$", "array<variant>")).alias("index", "_f"))
    keyed = flights_.select("partition", "offset", "index", "timestamp",
                            J.string_field("_f", "$.icao24").alias("key"), F.to_json("_f").alias("value"))
    return keyed.where(F.col("key").isNotNull() & (F.length("key") > 0))


# --------------------------------------------------------------------------------------
# Registry
# --------------------------------------------------------------------------------------

def registry_current(changelog: DataFrame) -> DataFrame:
    """Current registry table: per exact key the record with the greatest (timestamp,
    offset); a null value (tombstone) removes the key. Null keys are ignored."""
    latest = keep_greatest(changelog.where(F.col("key").isNotNull()).select("key", "value", "timestamp", "offset"),
                           ["key"], [F.col("timestamp"), F.col("offset")])
    return latest.where(F.col("value").isNotNull())


def registry_attributes(value: Column, manufacturer_name: str = "airline_manufacturer") -> list[Column]:
    """Manufacturer, model and airline from a registry value: not a JSON object (or no
    value) gives ``Unknown`` for all three; an absent or null field gives ``Unknown``; an
    empty string stays empty."""
    v = J.parse_json(value)
    obj = J.is_object(v)

    def attr(field: str) -> Column:
        return F.when(obj, F.coalesce(J.text_field(v, f"$.{field}"), F.lit(UNKNOWN))).otherwise(F.lit(UNKNOWN))

    return [attr("manufacturer").alias(manufacturer_name), attr("model").alias("aircraft_model"),
            attr("airline").alias("airline")]


def registry_versions(changelog: DataFrame) -> DataFrame:
    """Registry versions with their validity intervals, for point-in-time enrichment."""
    return validity_intervals(changelog.select(F.col("key").alias("_reg_key"), F.col("value").alias("_reg_value"),
                                               F.col("timestamp").alias("_reg_ts"), F.col("offset").alias("_reg_offset")),
                              "_reg_key", "_reg_ts", "_reg_offset").withColumnRenamed("_reg_key", "key")


def enrich_as_of(clean: DataFrame, changelog: DataFrame, inner: bool = False) -> DataFrame:
    """Clean records (with their record ``timestamp``) joined to the registry version current
    at that timestamp. ``inner`` keeps only records whose version exists and is not a
    deletion, and names the first attribute ``aircraft_manufacturer``."""
    versions = registry_versions(changelog)
    # Read before the join: once for each version, not for each record.
    attributes = registry_attributes(F.col("_reg_value"), "aircraft_manufacturer" if inner else "airline_manufacturer")
    names = versions.select(*attributes).columns
    joined = as_of_join(clean, versions.select("*", *attributes), "key", "timestamp", "left")
    if inner:
        joined = joined.where(F.col("valid_from").isNotNull() & F.col("_reg_value").isNotNull())
    return joined.select(*clean.columns, *[F.coalesce(name, F.lit(UNKNOWN)).alias(name) for name in names])


def enrich_replicated(clean: DataFrame, current: DataFrame) -> DataFrame:
    """Clean records joined to a replicated copy of the current registry on the payload's
    aircraft id, falling back to the record key. Spark broadcasts the registry when its
    measured size allows and shuffles it otherwise."""
    reg = current.select(F.col("key").alias("_reg_key"), F.col("value").alias("_reg_value"))
    joined = clean.join(reg, F.coalesce(F.col("icao24"), F.col("key")) == F.col("_reg_key"), "left")
    return joined.select(*clean.columns, *registry_attributes(F.col("_reg_value")))


# --------------------------------------------------------------------------------------
# State tracking
# --------------------------------------------------------------------------------------

def latest_state(clean: DataFrame) -> DataFrame:
    """Per aircraft key the last arrived clean record (greatest offset, then partition), even
    when its event time is older than one seen before."""
    rows = clean.where(F.col("key").isNotNull()).select("key", *CLEAN_FIELDS, "offset", "partition")
    return keep_greatest(rows, ["key"], [F.col("offset"), F.col("partition")]).drop("partition")


def active_flights(clean: DataFrame, ttl_s: int = 900) -> DataFrame:
    """Latest state of aircraft in the air and heard within ``ttl_s`` of the newest contact."""
    now = clean.agg(F.max("last_contact")).collect()[0][0]
    latest = latest_state(clean)
    if now is None:
        return latest.limit(0)
    return latest.where((F.col("on_ground") == F.lit(False)) & (F.col("last_contact") >= F.lit(now - ttl_s)))


def event_time(raw: DataFrame) -> DataFrame:
    """Event time per raw record: its last-contact slot (whole seconds) when the value is a
    JSON array with a number there; otherwise the greatest event time of earlier records of
    its partition, or its own record timestamp when it is the partition's first record."""
    v = J.parse_json("value")
    own = F.when(J.is_array(v) & J.kind_is_number(F.coalesce(J.json_kind(v, "$[4]"), F.lit("VOID"))),
                 F.timestamp_seconds(F.variant_get(v, "$[4]", "double").cast("bigint")))
    rows = raw.select("partition", "offset", "timestamp", own.alias("_own"))
    first = rows.groupBy("partition").agg(F.min("offset").alias("_first"))
    rows = (rows.join(first, "partition")
                .withColumn("_contrib", F.coalesce("_own", F.when(F.col("offset") == F.col("_first"), F.col("timestamp")))))
    rows = prior_max(rows, "_contrib", ["offset"], ["partition"], out="_before")
    return rows.select("partition", "offset",
                       F.coalesce("_own", "_before", "timestamp").alias("event_time"),
                       F.col("_own").isNotNull().alias("has_own_time"))


# --------------------------------------------------------------------------------------
# Velocity windows
# --------------------------------------------------------------------------------------

def timed_states(clean: DataFrame) -> DataFrame:
    """Clean records with a key, event time = last contact, and the stream time observed
    before each (greatest event time of earlier records of the same partition)."""
    rows = (clean.where(F.col("key").isNotNull())
                 .select("partition", "offset", "key", "velocity", "last_contact",
                         F.timestamp_seconds("last_contact").alias("event_time")))
    return prior_max(rows, "event_time", ["offset"], ["partition"], out="stream_time")


def velocity_windows(clean: DataFrame, size_s: int, hop_s: int | None = None, grace_s: int = 60) -> DataFrame:
    """Count, total and mean velocity per aircraft and epoch-aligned window; a record is
    not counted in a window whose end plus ``grace_s`` the stream time had reached."""
    windowed = W.assign_windows(timed_states(clean), "event_time", size_s, hop_s)
    counted = windowed.where(W.counted_in_window("stream_time", grace_s))
    return W.velocity_stats(counted.groupBy("key", "window_start", "window_end"))


def late_states(clean: DataFrame, size_s: int = 300, grace_s: int = 60) -> DataFrame:
    """The records a tumbling velocity window discards as too late, for auditing."""
    windowed = W.assign_windows(timed_states(clean), "event_time", size_s)
    return (windowed.where(~W.counted_in_window("stream_time", grace_s))
                    .select("partition", "offset", "key", "event_time", "window_start", "stream_time"))


def velocity_sliding(clean: DataFrame, size_s: int = 300, grace_s: int = 60) -> DataFrame:
    """Record-aligned velocity windows; a record is dropped when its time plus size and
    grace is at or below the stream time observed before it."""
    timed = timed_states(clean).withColumn("t_ms", F.col("last_contact") * 1000)
    deadline_ms = F.col("t_ms") + F.lit((size_s + grace_s) * 1000)
    kept = timed.where(F.col("stream_time").isNull() | (deadline_ms > F.unix_millis("stream_time")))
    return W.sliding_windows(kept, "key", "t_ms", size_s * 1000)


SESSION_DECISION = ddl_schema("partition int, offset bigint")


def _decide_late_records(gap_s: int):
    """Sorted by key, partition and offset: the bounds ``a, b`` of a key's sessions of on-time records
    (partition -1), then its late records in arrival order (time ``a``, stream time ``b``).

    A late record is kept when it reaches the session holding the stream time, whose start moves down as
    kept late records bridge towards lower sessions. Sessions stay sorted and more than a gap apart, so
    each record costs two binary searches.
    """
    def kept(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, starts, ends = None, [], []
        for pdf in frames:
            rows = []
            for key, part, off, a, b in pdf[["key", "partition", "offset", "a", "b"]].itertuples(index=False, name=None):
                if key != current:
                    current, starts, ends = key, [], []
                if part < 0:
                    starts.append(a)
                    ends.append(b)
                    continue
                top = bisect_right(starts, b) - 1
                if top >= 0 and ends[top] >= b and a >= starts[top] - gap_s:
                    if a < starts[top]:
                        low = bisect_left(ends, a - gap_s)
                        starts[low:top + 1], ends[low:top + 1] = [min(a, starts[low])], [ends[top]]
                    rows.append((part, off))
            yield pd.DataFrame(rows, columns=["partition", "offset"])
    return kept


def _replay(gap_s: int):
    """Records by key, partition and offset (time ``t``, stream time ``s``), replayed one by one.

    A key's sessions are kept as sorted starts and ends, more than a gap apart, so those that a
    record touches are neighbours.
    """
    def kept(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, starts, ends = None, [], []
        for pdf in frames:
            rows = []
            for key, part, off, t, s in pdf[["key", "partition", "offset", "t", "s"]].itertuples(index=False, name=None):
                if key != current:
                    current, starts, ends = key, [], []
                lo, hi = bisect_left(ends, t - gap_s), bisect_right(starts, t + gap_s)
                start, end = min([t, *starts[lo:hi]]), max([t, *ends[lo:hi]])
                if pd.isna(s) or end >= s:
                    starts[lo:hi], ends[lo:hi] = [start], [end]
                    rows.append((part, off))
            yield pd.DataFrame(rows, columns=["partition", "offset"])
    return kept


def velocity_sessions(clean: DataFrame, gap_s: int = 600) -> DataFrame:
    """Velocity statistics per aircraft session (records at most ``gap_s`` apart), with no
    grace for late records.

    A record at or after the stream time it arrived under is always kept, and such records
    arrive in time order, so their sessions are ordinary gap sessions (built in bounded
    time slices, see ``windows.sessions``). A late record can only be kept by joining the
    session that holds the stream time, so that session must contain an earlier record of
    the same key at exactly the stream time; every other late record is dropped in the JVM.
    The remaining late records are decided in arrival order in Python, as a sorted stream of
    them and of the on-time session bounds near them - session summaries, not records.

    That holds for keys whose records share a partition. The others, which a topic keyed by
    aircraft does not have, are replayed record by record as a sorted stream.
    """
    timed = timed_states(clean)
    arrival = F.col("partition").cast("bigint") * F.lit(1 << 40) + F.floor(F.col("offset") / F.lit(DEFAULT_OFFSET_BUCKET))
    timed = prior_max(timed, "last_contact", ["partition", "offset"], ["key"], arrival, out="key_before")
    # Both stream times feed three branches below; a reliable checkpoint (in the session's
    # checkpoint folder) computes the parse and the two running maxima once.
    checkpoint_root(clean.sparkSession)
    timed = timed.select("key", "partition", "offset", "velocity", "last_contact", "stream_time",
                         "key_before").checkpoint()
    s = F.unix_seconds("stream_time")
    on_time = F.col("stream_time").isNull() | (F.col("last_contact") >= s)
    undecided = ~on_time & (F.col("key_before") == s)
    base = timed.select("key", "partition", "offset", "velocity", F.col("last_contact").alias("t"),
                        s.alias("s"), on_time.alias("on_time"), undecided.alias("candidate"))
    spread = base.groupBy("key").agg((F.min("partition") < F.max("partition")).alias("spread")).where("spread").select("key")
    scattered, base = base.join(spread, "key", "left_semi"), base.join(spread, "key", "left_anti")
    replayed = scattered.join(scattered.repartition("key").sortWithinPartitions("key", "partition", "offset")
                                       .mapInPandas(_replay(gap_s), SESSION_DECISION), ["partition", "offset"], "left_semi")
    kept = base.where("on_time")
    late = base.where("candidate")
    bounds = (W.sessions(kept, "key", "t", gap_s)
               .select("key", F.unix_seconds("session_start").alias("a"), F.unix_seconds("session_end").alias("b")))
    reach = late.groupBy("key").agg(F.min("t").alias("_lo"), F.max("s").alias("_hi"))
    near = (bounds.join(reach, "key")
                  .where((F.col("b") >= F.col("_lo") - gap_s) & (F.col("a") <= F.col("_hi"))))
    rows = (late.select("key", "partition", "offset", F.col("t").alias("a"), F.col("s").alias("b"))
                .unionByName(near.select("key", F.lit(-1).alias("partition"), F.lit(0).cast("bigint").alias("offset"), "a", "b")))
    decided = (rows.repartition("key").sortWithinPartitions("key", "partition", "offset", "a")
                   .mapInPandas(_decide_late_records(gap_s), SESSION_DECISION))
    rescued = late.join(decided, ["partition", "offset"], "left_semi")
    return W.sessions(kept.unionByName(rescued).unionByName(replayed), "key", "t", gap_s)


# --------------------------------------------------------------------------------------
# Flights and features
# --------------------------------------------------------------------------------------

FLIGHT_INT64 = ["firstSeen", "lastSeen"]
FLIGHT_INT32 = ["estDepartureAirportHorizDistance", "estDepartureAirportVertDistance",
                "estArrivalAirportHorizDistance", "estArrivalAirportVertDistance",
                "departureAirportCandidatesCount", "arrivalAirportCandidatesCount"]
FLIGHT_STRINGS = ["estDepartureAirport", "estArrivalAirport", "callsign"]
FLIGHT_COLUMNS = ["icao24", "firstSeen", "estDepartureAirport", "lastSeen", "estArrivalAirport", "callsign",
                  *FLIGHT_INT32]


def validate_flights(raw: DataFrame) -> DataFrame:
    """Check flight records against the flight contract. Valid: a JSON object whose
    ``icao24`` is a non-empty string, whose times are integers and distances and counts
    32-bit integers (a number written as text is invalid), and whose airports and callsign
    are strings, null or absent; unknown fields are ignored. Valid rows carry the typed
    fields as sent; rejected rows have ``valid`` false, null fields and in ``failed_rule``
    ``json_object`` or the first of the contract's fields that breaks its rule."""
    parsed = J.with_parsed(raw, "value", "_v", ["partition", "offset", "key", "timestamp", "value"])
    v = F.col("_v")

    def rule(f: str) -> Column:
        kind = J.json_kind(v, f"$.{f}")
        if f == "icao24":
            return (kind == "STRING") & (F.length(F.variant_get(v, "$.icao24", "string")) > 0)
        if f in FLIGHT_STRINGS:
            return kind.isNull() | kind.isin("STRING", "VOID")
        if f in FLIGHT_INT64:
            return kind == "BIGINT"
        return (kind == "BIGINT") & F.try_variant_get(v, f"$.{f}", "bigint").between(-(1 << 31), (1 << 31) - 1)

    rules = [("json_object", J.is_object(v)), *((f, rule(f)) for f in FLIGHT_COLUMNS)]
    reason = F.lit(None).cast("string")
    for name, kept in reversed(rules):
        reason = F.when(~F.coalesce(kept, F.lit(False)), F.lit(name)).otherwise(reason)
    typed = {
        "icao24": F.variant_get(v, "$.icao24", "string"),
        **{f: F.variant_get(v, f"$.{f}", "bigint") for f in FLIGHT_INT64},
        **{f: F.variant_get(v, f"$.{f}", "string") for f in FLIGHT_STRINGS},
        **{f: F.variant_get(v, f"$.{f}", "int") for f in FLIGHT_INT32},
    }
    checked = parsed.withColumn("failed_rule", reason).withColumn("valid", F.col("failed_rule").isNull())
    return checked.select("partition", "offset", "key", "timestamp", "value", "valid", "failed_rule",
                          *[F.when(F.col("valid"), typed[c]).alias(c) for c in FLIGHT_COLUMNS])


def flights_of_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The flights of landed poll responses, and those that break the contract.

    ``responses(request_begin, request_end, value)`` hold a JSON array of flights each. Flights are
    published with their typed fields, keyed by aircraft; the others keep their value and the rule they fail.
    """
    each = F.posexplode(F.from_json("value", "array<string>"))
    listed = responses.select("request_begin", "request_end", each.alias("offset", "value"))
    asked = F.struct("request_begin", "request_end")  # rides along as the record's key
    checked = validate_flights(listed.select(asked.alias("key"), "value", F.lit(0).alias("partition"), F.col("offset").cast("bigint"),
                                             F.lit(None).cast("timestamp").alias("timestamp")))
    published = checked.where("valid").select("key.*", F.col("icao24").alias("key"), *FLIGHT_COLUMNS[1:])
    return published, checked.where("not valid").select("key.*", "value", "failed_rule")


def flight_state_pairs(flights: DataFrame, clean: DataFrame, bound_s: int = 10_800) -> DataFrame:
    """Every (valid flight record, clean state record) pair with equal non-null keys and
    record times at most ``bound_s`` apart, bounds included."""
    left = (flights.where(F.col("valid") & F.col("key").isNotNull())
                   .select(F.col("partition").alias("flight_partition"), F.col("offset").alias("flight_offset"),
                           "key", F.col("timestamp").alias("flight_timestamp"),
                           *[F.col(c).alias(f"f_{c}") for c in FLIGHT_COLUMNS]))
    right = (clean.where(F.col("key").isNotNull())
                  .select(F.col("partition").alias("state_partition"), F.col("offset").alias("state_offset"),
                          "key", F.col("timestamp").alias("state_timestamp"),
                          *[F.col(c).alias(f"s_{c}") for c in CLEAN_FIELDS]))
    return interval_join(left, right, "key", "flight_timestamp", "state_timestamp", bound_s)


def feature_vectors(pairs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Nested features per (flight, state) pair: intent (airports), kinematics, temporal
    (seconds since departure, UTC hour, ISO weekday) and spatial features. Columns of ``pairs``
    that ``keep`` names come last."""
    lc = F.col("s_last_contact")
    first = F.col("f_firstSeen")
    since = F.when((lc > 0) & (first > 0), lc - first).otherwise(F.lit(-1)).cast("bigint")
    return pairs.select(
        "flight_partition", "flight_offset", "state_partition", "state_offset",
        F.col("f_icao24").alias("icao24"),
        lc.alias("timestamp"),
        F.struct(F.coalesce("f_estDepartureAirport", F.lit(UNKNOWN)).alias("departure_airport"),
                 F.coalesce("f_estArrivalAirport", F.lit(UNKNOWN)).alias("arrival_airport")).alias("intent_features"),
        F.struct(F.col("s_geo_altitude").alias("altitude"), F.col("s_velocity").alias("velocity"),
                 F.col("s_vertical_rate").alias("vertical_rate")).alias("kinematic_features"),
        F.struct(since.alias("seconds_since_departure"), utc_hour(lc).alias("hour_of_day"),
                 iso_weekday(lc).alias("day_of_week")).alias("engineered_temporal_features"),
        F.struct(F.col("s_latitude").alias("current_latitude"), F.col("s_longitude").alias("current_longitude"),
                 (F.col("f_estArrivalAirportHorizDistance") / F.lit(1000.0)).alias("distance_to_dest_km"))
         .alias("engineered_spatial_features"),
        *keep,
    )


def prepare_registry(export: DataFrame) -> DataFrame:
    """Registry export rows ready to publish: fields stripped, blank ids skipped,
    ``manufacturername`` and ``operator`` renamed; an absent column gives ``Unknown``."""
    def field(name: str) -> Column:
        return trim_whitespace(name) if name in export.columns else F.lit(UNKNOWN)

    rows = export.select(field("icao24").alias("icao24"), field("manufacturername").alias("manufacturer"),
                         field("model").alias("model"), field("operator").alias("airline"))
    return rows.where(F.col("icao24").isNotNull() & (F.col("icao24") != ""))


# --------------------------------------------------------------------------------------
# Jobs over a folder of topic dumps: (spark, folder) -> result
# --------------------------------------------------------------------------------------

def _states(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "state_messages")


def _clean(spark: SparkSession, folder: str, keep_timestamp: bool = False) -> DataFrame:
    return clean_state_vectors(_states(spark, folder), keep_timestamp)


def clean_state_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def registry_current_state(spark: SparkSession, folder: str) -> DataFrame:
    return registry_current(read_table(spark, folder, "aircraft_registry"))


def flight_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    enriched = enrich_as_of(_clean(spark, folder, True), read_table(spark, folder, "aircraft_registry"))
    return enriched.drop("timestamp")


def enrich_inner_job(spark: SparkSession, folder: str) -> DataFrame:
    enriched = enrich_as_of(_clean(spark, folder, True), read_table(spark, folder, "aircraft_registry"), inner=True)
    return enriched.select("partition", "offset", "key", "velocity", "last_contact", "aircraft_manufacturer",
                           "aircraft_model", "airline")


def enrich_broadcast_job(spark: SparkSession, folder: str) -> DataFrame:
    current = registry_current(read_table(spark, folder, "aircraft_registry"))
    enriched = enrich_replicated(_clean(spark, folder), current)
    return enriched.select("partition", "offset", "key", "icao24", "velocity", "last_contact",
                           "airline_manufacturer", "aircraft_model", "airline")


def telemetry_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return event_time(_states(spark, folder))


def latest_aircraft_state(spark: SparkSession, folder: str) -> DataFrame:
    return latest_state(_clean(spark, folder))


def active_flights_job(spark: SparkSession, folder: str) -> DataFrame:
    return active_flights(_clean(spark, folder))


def active_flights_enriched(spark: SparkSession, folder: str) -> DataFrame:
    active = active_flights(_clean(spark, folder))
    current = registry_current(read_table(spark, folder, "aircraft_registry"))
    joined = active.join(current.select(F.col("key").alias("_reg_key"), F.col("value").alias("_reg_value")),
                         F.col("key") == F.col("_reg_key"), "left")
    return joined.select("key", "icao24", "callsign", "last_contact", "longitude", "latitude", "velocity",
                         *registry_attributes(F.col("_reg_value")))


def velocity_tumbling_windows(spark: SparkSession, folder: str) -> DataFrame:
    return velocity_windows(_clean(spark, folder), 300, 300, 60)


def velocity_hopping_windows(spark: SparkSession, folder: str) -> DataFrame:
    return velocity_windows(_clean(spark, folder), 300, 120, 60)


def velocity_sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    return velocity_sliding(_clean(spark, folder))


def velocity_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    return velocity_sessions(_clean(spark, folder))


def late_telemetry_drops(spark: SparkSession, folder: str) -> DataFrame:
    return late_states(_clean(spark, folder))


def flight_contract_validation(spark: SparkSession, folder: str) -> DataFrame:
    return validate_flights(read_table(spark, folder, "flight_messages")).select("partition", "offset", "valid",
                                                                                  *FLIGHT_COLUMNS)


def flight_state_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    pairs = flight_state_pairs(validate_flights(read_table(spark, folder, "flight_messages")),
                               _clean(spark, folder, True))
    return pairs.select("flight_partition", "flight_offset", "state_partition", "state_offset", "key",
                        "flight_timestamp", "state_timestamp")


def flight_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    pairs = flight_state_pairs(validate_flights(read_table(spark, folder, "flight_messages")),
                               _clean(spark, folder, True))
    return feature_vectors(pairs)


def explode_state_responses_job(spark: SparkSession, folder: str) -> DataFrame:
    return explode_state_responses(_states(spark, folder))
