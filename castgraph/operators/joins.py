"""Skew-aware joins for data in which one title or person accounts for a large share of the rows."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.workspace import Stage, stage

BROADCAST_ROWS_SETTING = "spark.castgraph.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

# Target number of members per join key when a group is expanded into pairs.
BLOCK_SIZE = 128
# Enough hash buckets to balance the tasks, but few enough to count cheaply.
BUCKETS_PER_TASK = 32


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether this many narrow rows (a key and a few numbers) fit the broadcast limit."""
    return row_count <= int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row bound ``at_most`` fits the limit."""
    return F.broadcast(df) if fits_broadcast(df.sparkSession, at_most) else df


def find_skewed_keys(key_counts: DataFrame, total_rows: int) -> DataFrame:
    """Return the keys that hold over a quarter of one task's share of ``total_rows``.

    ``key_counts`` must have two columns: a unique key and its row count. In the result, ``_salts``
    is the number of salt values each key needs.
    """
    key, count_col = key_counts.columns
    threshold = _max_rows_per_key(key_counts.sparkSession, total_rows)
    return key_counts.where(F.col(count_col) > threshold).select(
        key, F.ceil(F.col(count_col) / threshold).alias("_salts")
    )


def _max_rows_per_key(spark: SparkSession, total_rows: int) -> float:
    return max(total_rows / (4 * shuffle_partitions(spark)), 1)


def repartition_salted_pairs(
    pairs: DataFrame, key: str, other_key: str, skewed_keys: DataFrame
) -> DataFrame:
    """Repartition pairs so that grouping by both keys and the new ``_salt`` needs no extra shuffle.

    Hashing both keys would scatter each run of rows with the same ``key``. Keeping runs together
    lets their repeated values compress well. Only keys from :func:`find_skewed_keys` are split.
    """
    salt = F.pmod(F.xxhash64(other_key), F.coalesce("_salts", F.lit(1)))
    salted = pairs.join(F.broadcast(skewed_keys), key, "left").select(
        salt.alias("_salt"), *pairs.columns
    )
    return salted.repartition(shuffle_partitions(pairs.sparkSession), key, "_salt")


class ReusableJoinTable:
    """A large table that is joined repeatedly on the same key, such as in each step of a search.

    A probe that is known to be small is broadcast. Otherwise, the table is partitioned by the join
    key with skewed keys salted. Inside :meth:`pinned` the partitioned table is cached, so a loop
    shuffles the table once and then shuffles only the probes.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        self._rows = rows
        self._key = key
        self._pins = 0
        self._cached = False

    def join(self, probe: DataFrame, at_most: int) -> DataFrame:
        """Inner join with ``probe``, which has at most ``at_most`` narrow rows."""
        if fits_broadcast(probe.sparkSession, at_most):
            return self._rows.join(F.broadcast(probe), self._key)
        return self.join_salted(probe)

    def join_salted(self, probe: DataFrame) -> DataFrame:
        """Inner join with a ``probe`` of any size, salting any skewed keys."""
        if self._pins and not self._cached:
            self._partitioned.persist()
            self._cached = True
        if not self.hot_keys.count:
            return self._partitioned.join(probe, self._key)
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        replicated = (
            self._with_salt_counts(probe).withColumn("_salt", all_salts).drop("_salts")
        )
        return self._partitioned.join(replicated, [self._key, "_salt"]).drop("_salt")

    @contextmanager
    def pinned(self) -> Iterator[None]:
        """Keep the partitioned table cached until the outermost ``pinned`` context exits."""
        self._pins += 1
        try:
            yield
        finally:
            self._pins -= 1
            if self._cached and not self._pins:
                self._partitioned.unpersist()
                self._cached = False

    @cached_property
    def hot_keys(self) -> Stage:
        """Keys with over a quarter of one task's share of rows (at most four per shuffle partition).

        A skewed key pushes its hash bucket over the threshold, so per-key counts are computed only
        for those buckets.
        """
        spark = self._rows.sparkSession
        bucket = F.pmod(
            F.xxhash64(self._key), F.lit(BUCKETS_PER_TASK * shuffle_partitions(spark))
        )
        bucket_counts = dict(self._rows.groupBy(bucket).count().collect())
        total_rows = sum(bucket_counts.values())
        threshold = _max_rows_per_key(spark, total_rows)
        candidates = self._rows.where(
            bucket.isin(
                [
                    bucket_id
                    for bucket_id, count in bucket_counts.items()
                    if count > threshold
                ]
            )
        )
        return stage(
            find_skewed_keys(candidates.groupBy(self._key).count(), total_rows)
        )

    @cached_property
    def _partitioned(self) -> DataFrame:
        df, keys = self._rows, [self._key]
        if self.hot_keys.count:
            salt = F.pmod(F.xxhash64(*df.columns), F.col("_salts"))
            df = self._with_salt_counts(df).withColumn("_salt", salt).drop("_salts")
            keys.append("_salt")
        partitioned = df.repartition(shuffle_partitions(df.sparkSession), *keys)
        return partitioned.sortWithinPartitions(*keys)

    def _with_salt_counts(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.hot_keys.rows), self._key, "left").fillna(
            1, ["_salts"]
        )


def join_in_blocks(
    probe: DataFrame,
    members: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    size_col: str,
) -> DataFrame:
    """Join each ``probe`` row with every member of its group, splitting large groups into blocks.

    This join outputs far more rows than it reads, which adaptive skew handling cannot detect.
    Members are therefore hashed on ``member_col`` into blocks of about ``BLOCK_SIZE`` and probe
    rows are replicated to each block, spreading a large group over as many tasks as it has blocks.
    Both sides must have the group's member count in ``size_col``.
    """
    join_keys = [*group_cols, "_block"]
    num_partitions = shuffle_partitions(probe.sparkSession)
    num_blocks = F.ceil(F.col(size_col) / BLOCK_SIZE)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    # One partition may hold all of a group's probe rows, so repartition before replicating them.
    replicated = probe.repartition(num_partitions).withColumn("_block", all_blocks)
    blocked_members = members.withColumn(
        "_block", F.pmod(F.xxhash64(member_col), num_blocks)
    ).drop(size_col)
    return (
        replicated.repartition(num_partitions, *join_keys)
        .join(blocked_members, join_keys)
        .drop("_block")
    )
