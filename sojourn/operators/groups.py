"""Skew-aware window functions and joins over grouped rows.

A mail loop can give one issue a third of the log, and one bot can make a third of all changes. A standard
window or join on such a hot key processes that third in a single task. :func:`split` detects skewed groups
from a sample and handles them separately:

* Light groups, the vast majority, use standard windows and joins.
* Heavy (skewed) groups are range-partitioned into *chunks* by sort key. Windows run per chunk, and values
  from the other chunks are joined in from a summary with one row per chunk.

Spark sizes tasks by compressed bytes, but sorts and aggregations hold rows uncompressed, and one task may run
several of them. Task counts for both light rows and chunks are therefore based on row counts.

Sampling affects only partitioning, never results. Chunk boundaries are literals in the query plan, so a
task retried after executor loss assigns every row to the same partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sojourn.config import get_setting
from sojourn.functions.times import ColumnOrName, as_column

MIN_CHUNK_ROWS = 20_000
MAX_TASK_ROWS = 250_000
MAX_CHUNKS = 100_000
MAX_SAMPLE_ROWS = 1_000_000
SAMPLE_ROWS_PER_CHUNK = 100

_CHUNK_COLUMN = "_piece"
_SEED = 7
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate over the ordered rows of a group.

    ``gather`` aggregates a column over the other rows of a window, ``summarise`` aggregates it over a whole
    chunk, and ``combine`` merges the current row's value with the partial aggregates, ordered nearest first.
    """

    value: Column
    gather: Callable[[str, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, list[Column]], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def before(value: ColumnOrName) -> RunningAggregate:
    """Take the previous non-null value. Wrap a nullable value in a struct to get the immediately preceding row's."""
    return RunningAggregate(
        as_column(value),
        gather=lambda name, window: F.expr(f"lag(`{name}`) IGNORE NULLS").over(window),
        summarise=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=lambda current, partials: F.coalesce(*partials),
    )


def after(value: ColumnOrName) -> RunningAggregate:
    """Take the next non-null value."""
    return RunningAggregate(
        as_column(value),
        gather=lambda name, window: F.expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        summarise=lambda column, sort_key: F.min_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=lambda current, partials: F.coalesce(*partials),
    )


def forward_fill(value: ColumnOrName) -> RunningAggregate:
    """Fill nulls with the previous non-null value."""
    return replace(
        before(value), combine=lambda current, partials: F.coalesce(current, *partials)
    )


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Compute the cumulative sum of a non-null integer or boolean, including the current row."""
    return RunningAggregate(
        as_column(value).cast("long"),
        gather=lambda name, window: F.sum(name).over(_preceding_rows(window)),
        summarise=lambda column, sort_key: F.sum(column),
        combine=lambda current, partials: sum(map(F.zeroifnull, partials), current),
    )


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Compute the cumulative minimum, including the current row and ignoring nulls."""
    return RunningAggregate(
        as_column(value),
        gather=lambda name, window: F.min(name).over(_preceding_rows(window)),
        summarise=lambda column, sort_key: F.min(column),
        combine=lambda current, partials: F.least(current, *partials),
    )


def _with_aggregate_inputs(
    df: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    return df.withColumns({name: agg.value for name, agg in aggregates.items()})


def _window_aggregates(
    aggregates: dict[str, RunningAggregate], window: WindowSpec
) -> Column:
    return F.struct(
        *(agg.gather(name, window).alias(name) for name, agg in aggregates.items())
    )


@dataclass(frozen=True)
class _RangeBounds:
    """Sorted, JSON-encoded ``bounds`` for range-partitioning rows by the sort key ``place``."""

    place: Column
    place_type: str
    bounds: Sequence[str]

    @property
    def count(self) -> int:
        return len(self.bounds) + 1

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row a chunk ID by binary search over the bounds. Each comparison determines one bit of the ID."""
        df = df.withColumn("_place", self.place.cast(self.place_type))
        chunk_id = F.lit(0)
        for bit in reversed(range(len(self.bounds).bit_length())):
            midpoints = ",".join(self.bounds[2**bit - 1 :: 2 ** (bit + 1)])
            bound = F.get(
                F.from_json(
                    F.lit(f"[{midpoints}]"),
                    f"array<{self.place_type}>",
                    _JSON_TIMESTAMP_OPTIONS,
                ),
                chunk_id,
            )
            df = df.withColumn(
                _CHUNK_COLUMN,
                2 * chunk_id + F.when(bound <= F.col("_place"), 1).otherwise(0),
            )
            chunk_id = F.col(_CHUNK_COLUMN)
        return df.withColumn(_CHUNK_COLUMN, chunk_id).drop("_place")


@dataclass(frozen=True)
class SkewedGroups:
    """Rows grouped by key and split into heavy (skewed) and light groups. Either DataFrame may be ``None``.

    ``n_tasks`` is the task count for the light rows, or ``None`` if they are few enough to let Spark decide.
    ``n_heavy_tasks`` is the equivalent for the heavy rows.
    """

    by: Sequence[str]
    order: Sequence[ColumnOrName]
    light: DataFrame | None
    heavy: DataFrame | None = None
    is_heavy: Column | None = None
    pieces: _RangeBounds | None = None
    n_tasks: int | None = None
    n_heavy_tasks: int | None = None
    is_spread: bool = False

    def transform(self, func: Callable[..., DataFrame], *args: object) -> SkewedGroups:
        """Apply ``func``, such as a filter or per-group aggregation. It must not combine rows across groups."""
        return self._with(lambda df: func(df, *args), lambda df: func(df, *args))

    def rows(self) -> DataFrame:
        """Union the light and heavy rows into one DataFrame."""
        if self.heavy is None:
            return self.light
        heavy_df = self.heavy.drop(_CHUNK_COLUMN)
        return heavy_df if self.light is None else self.light.unionByName(heavy_df)

    def spread(self) -> SkewedGroups:
        """Repartition the light rows by key, at most once, into bounded partitions that Spark will not coalesce."""
        if self.n_tasks is None or self.is_spread:
            return self
        return replace(
            self, light=self.light.repartition(self.n_tasks, *self.by), is_spread=True
        )

    def collapse(self, columns: Sequence[str], lowest: Sequence[str]) -> SkewedGroups:
        """Deduplicate on ``columns``, which must include the group key, keeping the minimum of each ``lowest`` column.

        Light rows are repartitioned by key first so that this and all later steps share one shuffle.
        Heavy rows are partially aggregated before the final shuffle, because they may all be duplicates of one row.
        They may also all be distinct, so for large inputs both aggregation stages run in tasks of bounded size.
        """

        def deduplicate(df: DataFrame, *extra_keys: str) -> DataFrame:
            return df.groupBy(*extra_keys, *columns).agg(
                *(F.min(name).alias(name) for name in lowest)
            )

        def deduplicate_with_salt(df: DataFrame) -> DataFrame:
            salted_df = df.withColumn(
                "_salt", F.pmod(F.hash(*columns, *lowest), self.n_heavy_tasks)
            )
            partial_df = deduplicate(
                salted_df.repartitionById(self.n_heavy_tasks, "_salt"), "_salt"
            )
            return deduplicate(partial_df.repartition(self.n_heavy_tasks, *columns))

        return self.spread()._with(
            lambda df: deduplicate(df if self.n_tasks else df.repartition(*self.by)),
            deduplicate_with_salt if self.n_heavy_tasks else deduplicate,
        )

    def lookup(self, table: DataFrame, how: str = "left") -> SkewedGroups:
        """Join a lookup table of any size that has at most one row per group.

        Only the lookup rows for heavy groups are broadcast, and :func:`split` caps their number.
        A small table needs no shuffle, so the caller must call :meth:`spread` before joining a large one.
        """
        join_keys = list(self.by)
        if table.select(join_keys).dtypes != self.light.select(join_keys).dtypes:
            raise TypeError(
                f"Heavy groups may be recognised by hash, so {join_keys} must have the same types on both sides"
            )
        # Co-partition the lookup table, or Spark might reshuffle the rows to match its partitioning.
        lookup_df = (
            table.repartition(self.n_tasks, *join_keys) if self.is_spread else table
        )
        return self._with(
            lambda df: df.join(lookup_df, join_keys, how),
            lambda df: df.join(
                F.broadcast(table.filter(self.is_heavy)), join_keys, how
            ),
        )

    def annotate(self, **aggregates: Column) -> SkewedGroups:
        """Add group-level ``aggregates`` to every row. The group key must not be null.

        Light groups use a window. Heavy groups are aggregated to one row each and joined back by broadcast.
        """
        group_window = Window.partitionBy(*self.by)
        agg_columns = [agg.alias(name) for name, agg in aggregates.items()]
        return self.spread()._with(
            lambda df: df.withColumns(
                {name: agg.over(group_window) for name, agg in aggregates.items()}
            ),
            lambda df: df.join(
                F.broadcast(df.groupBy(*self.by).agg(*agg_columns)), list(self.by)
            ),
        )

    def scan(self, **aggregates: RunningAggregate) -> SkewedGroups:
        """Add one column per running aggregate, computed over each group in sort order."""
        return self.spread()._with(
            lambda df: self._scan_whole(df, aggregates),
            lambda df: self._scan_pieces(df, aggregates),
        )

    def _scan_whole(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        group_window = Window.partitionBy(*self.by).orderBy(*self.order)
        result_columns = {
            name: agg.combine(F.col(name), [agg.gather(name, group_window)])
            for name, agg in aggregates.items()
        }
        return _with_aggregate_inputs(df, aggregates).withColumns(result_columns)

    def _scan_pieces(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        partitioned_df = df
        if _CHUNK_COLUMN not in df.columns:
            df = self.pieces.assign(df)
            partitioned_df = df.repartitionById(self.pieces.count, _CHUNK_COLUMN)

        chunk_window = Window.partitionBy(_CHUNK_COLUMN, *self.by).orderBy(*self.order)
        result_columns = {
            name: agg.combine(
                F.col(name), [F.col(f"_near.{name}"), F.col(f"_far.{name}")]
            )
            for name, agg in aggregates.items()
        }
        return (
            _with_aggregate_inputs(partitioned_df, aggregates)
            .withColumn("_near", _window_aggregates(aggregates, chunk_window))
            .join(
                F.broadcast(self._carried(df, aggregates)),
                F.struct(_CHUNK_COLUMN, *self.by) == F.col("_slot"),
                "left",
            )
            .withColumns(result_columns)
            .drop("_slot", "_near", "_far")
        )

    def _carried(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each chunk of each group, compute the partial aggregates over the group's other chunks.

        A chunk may span a group boundary, so the row count is at most the number of chunks plus the number of
        heavy groups. Both are capped regardless of input size.
        """
        sort_key = _place(self.order)
        summaries_df = (
            _with_aggregate_inputs(df, aggregates)
            .groupBy(_CHUNK_COLUMN, *self.by)
            .agg(
                *(
                    agg.summarise(F.col(name), sort_key).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        cross_chunk_window = Window.partitionBy(*self.by).orderBy(_CHUNK_COLUMN)
        return summaries_df.select(
            F.struct(_CHUNK_COLUMN, *self.by).alias("_slot"),
            _window_aggregates(aggregates, cross_chunk_window).alias("_far"),
        )

    def _with(
        self,
        light_func: Callable[[DataFrame], DataFrame],
        heavy_func: Callable[[DataFrame], DataFrame],
    ) -> SkewedGroups:
        return replace(
            self,
            light=None if self.light is None else light_func(self.light),
            heavy=None if self.heavy is None else heavy_func(self.heavy),
        )


def split(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName] = (),
    n_rows: int | None = None,
) -> SkewedGroups:
    """Group ``df`` by key and isolate the skewed groups that are too large for one shuffle partition.

    ``order`` is required by :meth:`SkewedGroups.scan`. It sorts ascending with nulls first and must be unique
    within a group. ``df`` is read more than once, so it should be a table scan or be materialized. ``n_rows``
    is an optional upper bound on group size; sampling is skipped if it is too small for any group to be heavy.
    """
    spark = df.sparkSession
    min_chunk_rows = _min_chunk_rows(spark)
    if n_rows is not None and n_rows <= 2 * min_chunk_rows:
        return SkewedGroups(by, order, light=df)

    fraction = min(1.0, SAMPLE_ROWS_PER_CHUNK / min_chunk_rows)
    group_key = _group_key_or_hash(df, by)
    sort_key = _place([F.xxhash64(*by), *order])
    sample_df = df.sample(fraction, _SEED).select(
        group_key.alias("group"), sort_key.alias("place")
    )
    if order:
        sample_df.persist()
    try:
        counts_df = sample_df.rollup("group").agg(
            F.count("*").alias("count"), F.grouping("group").alias("is_total")
        )
        top_counts = (
            counts_df.filter(f"count > {2 * min_chunk_rows * fraction}")
            .orderBy(F.desc("count"))
            .take(MAX_CHUNKS + 1)
        )
        total_rows = max((row["count"] / fraction for row in top_counts), default=0)
        chunk_rows = _target_chunk_rows(spark, total_rows, per_partition=2)
        group_sizes = {
            row["group"]: row["count"] / fraction
            for row in top_counts
            if not row["is_total"]
        }
        heavy_sizes = {
            key: size for key, size in group_sizes.items() if size > 2 * chunk_rows
        }
        if not heavy_sizes:
            return SkewedGroups(
                by, order, light=df, n_tasks=compute_task_count(spark, total_rows)
            )

        is_heavy = _null_safe_isin(group_key, heavy_sizes)
        n_heavy = sum(heavy_sizes.values())
        heavy_sample_df = sample_df.filter(_null_safe_isin(F.col("group"), heavy_sizes))
        range_bounds = (
            _sample_range_bounds(
                sort_key, heavy_sample_df, n_heavy * fraction, chunk_rows * fraction
            )
            if order
            else None
        )
        n_tasks = compute_task_count(spark, total_rows - n_heavy)
        n_heavy_tasks = compute_task_count(spark, n_heavy)
        return SkewedGroups(
            by,
            order,
            df.filter(~is_heavy),
            df.filter(is_heavy),
            is_heavy,
            range_bounds,
            n_tasks,
            n_heavy_tasks,
        )
    finally:
        sample_df.unpersist()


def _group_key_or_hash(df: DataFrame, by: Sequence[str]) -> Column:
    """Return a single string or integer key unchanged, to allow predicate pushdown. Hash any other key."""
    is_simple_key = [dtype for _, dtype in df.select(*by).dtypes] in (
        ["string"],
        ["int"],
        ["bigint"],
    )
    return F.col(by[0]) if is_simple_key else F.xxhash64(*by)


def _null_safe_isin(group_key: Column, values: Collection) -> Column:
    """Build an ``isin`` predicate that is never null, so every row matches either it or its negation."""
    is_match = group_key.isNotNull() & group_key.isin(
        sorted(value for value in values if value is not None)
    )
    return is_match | group_key.isNull() if None in values else is_match


def as_global_group(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    like: DataFrame | None = None,
) -> SkewedGroups:
    """Treat the whole table as one heavy group, for global row numbers and running totals.

    Scan output is sorted across partitions. ``by`` restarts the scan for each value of a low-cardinality key,
    such as month. ``like`` is a table with a similar distribution that is cheaper to sample than ``df``.
    """
    reference_df = df if like is None else like
    total_rows = reference_df.count()
    sort_key = _place([*by, *order])
    chunk_rows = _target_chunk_rows(df.sparkSession, total_rows, per_partition=1)
    range_bounds = _sample_range_bounds(
        sort_key, reference_df.select(sort_key.alias("place")), total_rows, chunk_rows
    )
    return SkewedGroups(by, order, light=None, heavy=df, pieces=range_bounds)


def compute_task_count(spark: SparkSession, n_rows: float) -> int | None:
    """How many tasks keep each within ``spark.sojourn.maxTaskRows`` and all cores busy. ``None`` if one would do."""
    min_tasks = math.ceil(n_rows / _max_task_rows(spark))
    n_cores = spark.sparkContext.defaultParallelism
    return (
        min(math.ceil(min_tasks / n_cores) * n_cores, MAX_CHUNKS)
        if min_tasks > 1
        else None
    )


def _max_task_rows(spark: SparkSession) -> int:
    return int(get_setting(spark, "maxTaskRows", str(MAX_TASK_ROWS)))


def _min_chunk_rows(spark: SparkSession) -> int:
    return int(get_setting(spark, "minPieceRows", str(MIN_CHUNK_ROWS)))


def _target_chunk_rows(
    spark: SparkSession, total_rows: float, per_partition: int
) -> float:
    """Return the chunk size that yields ``per_partition`` chunks per shuffle partition, clamped to the size limits."""
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    chunk_rows = min(total_rows / (per_partition * n_partitions), _max_task_rows(spark))
    return max(_min_chunk_rows(spark), chunk_rows, total_rows / MAX_CHUNKS)


def _place(order: Sequence[ColumnOrName]) -> Column:
    return F.struct(
        *(as_column(key).alias(f"key_{index}") for index, key in enumerate(order))
    )


def _sample_range_bounds(
    sort_key: Column, df: DataFrame, n_rows: float, chunk_rows: float
) -> _RangeBounds:
    """Compute bounds for equal-sized chunks from the quantiles of a bounded sample of the sort keys in ``df``."""
    n_chunks = max(2, round(n_rows / chunk_rows))
    fraction = min(
        1.0, min(n_chunks * SAMPLE_ROWS_PER_CHUNK, MAX_SAMPLE_ROWS) / max(n_rows, 1)
    )
    sample_df = df.select("place").sample(fraction, _SEED + 1)
    sorted_keys_df = sample_df.agg(F.expr("sort_array(collect_list(place)) AS places"))
    quantiles_df = sorted_keys_df.selectExpr(
        f"explode(transform(sequence(1, {n_chunks - 1}), n -> get(places, int(n / {n_chunks} * size(places)))))"
    )
    bounds = (
        quantiles_df.filter("col IS NOT NULL")
        .select(F.to_json("col", _JSON_TIMESTAMP_OPTIONS))
        .collect()
    )
    return _RangeBounds(sort_key, sample_df.dtypes[0][1], [row[0] for row in bounds])
