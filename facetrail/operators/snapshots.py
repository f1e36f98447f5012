"""Point-in-time attribute snapshots and the joins around them.

An entity (a unit serial number) logs attribute changes ``(seq, name,
value)``; ``seq`` is a logical clock.  An event of the entity at step ``s``
sees, for each attribute name, the value of the change with the highest
``seq <= s``, ties going to the greatest value.

With one event per entity the as-of join is an aggregate.  With several it is
a union plus an ordered window rather than a range join: changes and (event,
name) probes are interleaved per ``(entity, name)`` and each probe takes the
last change before it.  Work therefore grows with the number of changes plus
probes, never with changes x events.  Long histories are cut into stretches
of steps, so that no task sorts a whole one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetrail.functions.text import fail_unless

#: Steps of one history that are sorted together: at most so many changes, as each step holds one.
STRETCH_STEPS = 10_000


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def distinct_changes(attrs: DataFrame, key: str = "serial_num", seq: str = "seq", name: str = "name",
                     value: str = "value") -> DataFrame:
    """One row per (key, name, seq) holding the greatest value logged there.

    This is the tie rule of every snapshot, and it collapses repeated lines
    with a map-side partial aggregate before anything else shuffles.
    """
    return attrs.groupBy(key, name, seq).agg(F.max(value).alias(value))


def check_unique_events(events: DataFrame, key: str | Sequence[str] = "serial_num") -> DataFrame:
    """Pass the events through, failing the job if a key has two or more.

    An aggregate keeps one event and the count per key, so the rows of a key
    that repeats very often are never brought together.
    """
    keys = _cols(key)
    found = events.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct(*events.columns)).alias("_event"))
    message = F.concat(F.lit("more than one event for "), F.concat_ws(",", *[F.col(k) for k in keys]))
    return found.where(fail_unless(F.col("_n") <= 1, message)).select("_event.*")


def repeated_events(events: DataFrame, key: str = "serial_num") -> DataFrame:
    """Keys with more than one event, and how many: the report form of the check."""
    return events.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def events_with_history(events: DataFrame, attrs: DataFrame, key: str = "serial_num") -> DataFrame:
    """Events whose entity has at least one attribute row, at any seq (semi join)."""
    return events.join(attrs.select(key), on=key, how="left_semi")


def join_events(attrs: DataFrame, events: DataFrame, key: str, parts: Sequence[str], salts: int = 16) -> DataFrame:
    """Attribute rows joined to the events of their entity, each entity's rows dealt over ``salts`` tasks by the columns ``parts``.

    Every task needs the events, so there are ``salts`` copies of them.  They
    are sorted and never broadcast: Spark estimates their size from the files
    read, without the copies, and a broadcast passes through the driver.
    """
    salt = F.pmod(F.xxhash64(*parts), F.lit(salts)).cast("int")
    copies = events.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return attrs.withColumn("_salt", salt).join(copies.hint("merge"), [key, "_salt"]).drop("_salt")


def history_as_of(events: DataFrame, attrs: DataFrame, key: str = "serial_num", seq: str = "seq",
                  event_seq: str = "event_seq") -> DataFrame:
    """Every attribute row paired with its entity's event when ``seq <= event seq``.

    The event's own columns come first; its ``seq`` is renamed to
    ``event_seq``.  An equi join with the inclusive cutoff as a filter, which
    the optimizer keeps inside the join.
    """
    ev = events.withColumnRenamed(seq, event_seq)
    a = attrs.alias("a")
    e = ev.alias("e")
    joined = a.join(e, (F.col(f"a.{key}") == F.col(f"e.{key}")) & (F.col(f"a.{seq}") <= F.col(f"e.{event_seq}")))
    ev_cols = [F.col(f"e.{c}") for c in ev.columns]
    at_cols = [F.col(f"a.{c}") for c in attrs.columns if c != key]
    return joined.select(*ev_cols, *at_cols)


def stretch(seq: str, steps: int) -> Column:
    """The part of a history that a step belongs to; parts are in the order of their steps."""
    return F.floor(F.col(seq) / F.lit(steps))


def with_neighbour(changes: DataFrame, keys: Sequence[str], seq: str, side: Callable[[Column], Column], what: Column,
                   out: str, steps: int) -> DataFrame:
    """Add ``what`` of the next (``side`` is lead) or previous (lag) change of the same history; null where there is none.

    ``changes`` has one row per history and step, and ``what`` is a struct.
    Neighbours are found within stretches of ``steps`` steps; only the first
    and last change of each stretch then meet those of the others, so no task
    has to hold a long history.
    """
    within = Window.partitionBy(*keys, "_part").orderBy(seq)
    other = F.lag if side is F.lead else F.lead
    marked = changes.withColumn("_part", stretch(seq, steps)).select(
        *changes.columns, side(what).over(within).alias(out), other(F.lit(True)).over(within).isNull().alias("_edge"))
    inner = marked.where(F.col(out).isNotNull()).select(*changes.columns, out)
    edges = marked.where(F.col(out).isNull() | F.col("_edge"))
    across = edges.withColumn("_across", side(what).over(Window.partitionBy(*keys).orderBy(seq))).where(F.col(out).isNull())
    return inner.unionByName(across.select(*changes.columns, F.col("_across").alias(out)))


def attributes_as_of(events: DataFrame, attrs: DataFrame, key: str = "serial_num", seq: str = "seq",
                     name: str = "name", value: str = "value", as_of: str = "as_of", steps: int = STRETCH_STEPS) -> DataFrame:
    """For each event and each attribute name its entity ever logged, the
    value as of the event (null if every change of that name is later).

    ``events`` rows are probes identified by all their columns; the event's
    step is its ``seq`` column.  Events of entities without attribute rows
    give nothing.  A history is searched in stretches of ``steps`` steps; only
    probes with no change before them in their stretch look at earlier ones.
    """
    changes = distinct_changes(attrs.select(key, seq, name, value), key, seq, name, value)
    names = changes.select(key, name).distinct()
    ev_cols = events.columns
    probes = events.join(names, on=key, how="inner")
    tagged_changes = changes.select(
        F.col(key), F.col(name), F.col(seq).alias("_at"), F.lit(0).alias("_kind"), F.col(value).alias("_v"),
        *[F.lit(None).cast(events.schema[c].dataType).alias(f"_e_{c}") for c in ev_cols],
    )
    tagged_probes = probes.select(
        F.col(key), F.col(name), F.col(seq).alias("_at"), F.lit(1).alias("_kind"),
        F.lit(None).cast(attrs.schema[value].dataType).alias("_v"),
        *[F.col(c).alias(f"_e_{c}") for c in ev_cols],
    )
    within = Window.partitionBy(key, name, "_part").orderBy("_at", "_kind")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    marked = (tagged_changes.unionByName(tagged_probes).withColumn("_part", stretch("_at", steps))
              .withColumn("_held", F.last("_v", ignorenulls=True).over(within.rowsBetween(*so_far)))
              .withColumn("_closes", F.lead(F.lit(True)).over(within).isNull()))
    open_probe = (F.col("_kind") == 1) & F.col("_held").isNull()
    # The last row of a stretch hands its value on to the open probes of later ones.
    earlier = Window.partitionBy(key, name).orderBy("_at", "_kind").rowsBetween(*so_far)
    carried = (marked.where(open_probe | F.col("_closes"))
               .withColumn("_carried", F.last("_held", ignorenulls=True).over(earlier)).where(open_probe))
    output = lambda rows, held: rows.select(*[F.col(f"_e_{c}").alias(c) for c in ev_cols], F.col(name), F.col(held).alias(as_of))
    return output(marked.where((F.col("_kind") == 1) & F.col("_held").isNotNull()), "_held").unionByName(output(carried, "_carried"))


def attributes_as_of_one(events: DataFrame, attrs: DataFrame, key: str = "serial_num", seq: str = "seq",
                         name: str = "name", value: str = "value", as_of: str = "as_of", latest: str | None = None, salts: int = 16) -> DataFrame:
    """``attributes_as_of`` for events of which no entity has more than one.

    With one cutoff per entity the latest value is an aggregate, partly done
    before its shuffle.  The join to the cutoffs deals each entity's changes
    over ``salts`` tasks, so neither an entity nor a history is ever in one.
    ``latest`` names a column for the value of the last change of all.
    """
    cutoffs = events.select(F.struct(*events.columns).alias("_event"), key, F.col(seq).alias("_until"))
    change = F.struct(F.col(seq).alias("s"), F.col(value).alias("v"))
    best = [F.max(F.when(F.col(seq) <= F.col("_until"), change)).alias("_held")]
    if latest:
        best.append(F.max(change).alias("_latest"))
    values = [F.col(f"{c}.v").alias(out) for c, out in (("_held", as_of), ("_latest", latest)) if out]
    held = join_events(attrs.select(key, seq, name, value), cutoffs, key, [name, seq, value], salts)
    return (held.groupBy("_event", name).agg(*best)
            .select("_event.*", name, *values))


def entries_to_map(name: Column, val: Column) -> Column:
    """Aggregate (name, value) pairs into a map sorted by name; null values are left out."""
    return F.map_from_entries(
        F.array_sort(F.collect_list(F.when(val.isNotNull(), F.struct(name.alias("key"), val.alias("value")))))
    )


def snapshot_as_of(events: DataFrame, attrs: DataFrame, key: str = "serial_num", seq: str = "seq",
                   name: str = "name", value: str = "value", on_multiple: str = "error",
                   map_col: str = "attributes") -> DataFrame:
    """Each event with a map of the latest value of every attribute at or
    before it.

    * An entity with no event, or an event whose entity has no attribute
      rows, gives no row.
    * If every change comes after the event the map is empty.
    * ``on_multiple='error'`` fails the job when an entity has two events;
      ``'each'`` gives one snapshot per event row.
    """
    columns = events.columns
    if on_multiple == "error":
        per_name = attributes_as_of_one(check_unique_events(events, key), attrs, key, seq, name, value, as_of="_as_of")
    elif on_multiple == "each":
        events = events.withColumn("_row", F.monotonically_increasing_id())  # equal events stay apart
        per_name = attributes_as_of(events, attrs, key, seq, name, value, as_of="_as_of")
    else:
        raise ValueError("on_multiple must be 'error' or 'each'")
    snapshots = per_name.groupBy(*events.columns).agg(entries_to_map(F.col(name), F.col("_as_of")).alias(map_col))
    return snapshots.select(*columns, map_col)


def latest_attributes(attrs: DataFrame, key: str = "serial_num", seq: str = "seq", name: str = "name",
                      value: str = "value") -> DataFrame:
    """Last write wins per entity and name: (key, name, seq, value).

    The winner is the highest ``seq``, then the greatest value; line order
    and repeats do not matter.  ``max`` over a struct is a mergeable
    aggregate, so hot entities are reduced map-side.
    """
    best = F.max(F.struct(F.col(seq).alias("s"), F.col(value).alias("v")))
    return attrs.groupBy(key, name).agg(best.alias("_b")).select(
        key, name, F.col("_b.s").alias(seq), F.col("_b.v").alias(value))


def latest_attribute_map(attrs: DataFrame, key: str = "serial_num", seq: str = "seq", name: str = "name",
                         value: str = "value", map_col: str = "attributes") -> DataFrame:
    """One map per entity of its latest value per name (no cutoff)."""
    latest = latest_attributes(attrs, key, seq, name, value)
    return latest.groupBy(key).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(name).alias("key"),
                                                                F.col(value).alias("value"))))).alias(map_col))


def validity_intervals(attrs: DataFrame, key: str = "serial_num", seq: str = "seq", name: str = "name",
                       value: str = "value", steps: int = STRETCH_STEPS) -> DataFrame:
    """Change rows as step ranges: (key, name, valid_from, valid_to, value).

    One row per distinct seq of a (key, name); ``valid_to`` is the next
    greater seq, null for the last.  The value held over ``[valid_from,
    valid_to)`` is the snapshot value for any event in that range.
    """
    changes = distinct_changes(attrs.select(key, seq, name, value), key, seq, name, value)
    following = with_neighbour(changes, [key, name], seq, F.lead, F.struct(F.col(seq).alias("s")), "_next", steps)
    return following.select(key, name, F.col(seq).alias("valid_from"), F.col("_next.s").alias("valid_to"), value)


def cogroup_entities(events: DataFrame, attrs: DataFrame, key: str = "serial_num",
                     events_col: str = "events", attrs_col: str = "attributes") -> DataFrame:
    """One row per key found on either side, each side's rows as a sorted array.

    A missing side is an empty array, never null.  Each side is collected
    per key before the full outer join, so the join sees one row per key.
    This holds a whole entity's rows in one array, as the output requires.
    """
    def nest(df: DataFrame, col: str) -> DataFrame:
        fields = [c for c in df.columns if c != key]
        return df.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(col))

    ev, at = nest(events, events_col), nest(attrs, attrs_col)
    joined = ev.join(at, on=key, how="full")
    return joined.select(
        key,
        F.coalesce(events_col, F.array().cast(ev.schema[events_col].dataType)).alias(events_col),
        F.coalesce(attrs_col, F.array().cast(at.schema[attrs_col].dataType)).alias(attrs_col),
    )


def value_changes(attrs: DataFrame, key: str = "serial_num", seq: str = "seq", name: str = "name",
                  value: str = "value", steps: int = STRETCH_STEPS) -> DataFrame:
    """The steps at which an attribute's value actually changed.

    Per (key, name), distinct steps carry their winning value (greatest at a
    tie); a step is kept when its value differs from the previous step's,
    the first step always.  Columns: key, name, seq, value, previous_value.
    """
    changes = distinct_changes(attrs.select(key, seq, name, value), key, seq, name, value)
    marked = with_neighbour(changes, [key, name], seq, F.lag, F.struct(F.col(value).alias("v")), "_before", steps)
    changed = F.col("_before").isNull() | ~F.col(value).eqNullSafe(F.col("_before.v"))
    return marked.where(changed).select(key, name, seq, value, F.col("_before.v").alias("previous_value"))
