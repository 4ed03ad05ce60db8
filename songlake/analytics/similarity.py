"""Artists with the most similar listeners, exactly.

The similarity of two artists is the number of listeners they share, divided by the number who
listened to at least one of them. Artists are dealt into blocks, and each two blocks meet in one task,
which counts the listeners their artists share and keeps the nearest of each artist. So no pair of
artists leaves its task but these, and a task holds two blocks of bounded size. The busiest listeners
play nearly every artist, though, so their pairs alone would outnumber all others.

The ``BUSIEST`` listeners therefore form no pairs. Each artist has a bitmap of those among them who
played it, which adds their share to any pair found through other listeners. Artists that have only
busiest listeners in common are no such pair, but then nothing besides bitmap and number of
listeners matters. They are compared by these two, each combination once, and only for artists
whose own list could still change: a pair of this kind has a similarity of at most the artist's
busiest listeners divided by all its listeners.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from songlake.functions import is_known_user
from songlake.plans import star
from songlake.session import checkpoint_root
from songlake.sources.tables import read_inputs

BUSIEST = 16
#: The fewest blocks of artists, and the listeners of artists that one holds at most, on average.
BLOCKS, BLOCK_SIZE = 8, 4_000_000
PAIR_SCHEMA = "artist_id string, similar_artist_id string, common_listeners long, similarity double"


def _likeness(common: Column, one: str, other: str) -> Column:
    return common / (F.col(one) + F.col(other) - common)


def _first(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("similarity"), F.desc("common_listeners"), "similar_artist_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _by_bitmap(artists: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """Candidates for pairs that share busiest listeners alone."""
    group = ["busy", "listeners"]
    some = artists.where("busy != 0")
    # Of artists that agree in both, the first k besides the artist itself are enough.
    members = some.withColumn("nth", F.row_number().over(Window.partitionBy(*group).orderBy("artist_id"))).where(F.col("nth") <= k + 1)
    last = found.where(F.col("rank") == k).select("artist_id", F.col("similarity").alias("least"))
    could = F.bit_count("busy") / F.col("listeners")
    unsettled = some.join(last, "artist_id", "left").withColumn("least", F.coalesce("least", F.lit(0.0))).where(could >= F.col("least"))
    wanted = unsettled.groupBy(*group).agg(F.min("least").alias("least"))

    bits = F.explode(F.filter(F.sequence(F.lit(0), F.lit(BUSIEST - 1)), lambda b: F.getbit(F.col("busy"), b) == 1)).alias("bit")
    others = some.select(*group).distinct().select(F.col("busy").alias("their_busy"), F.col("listeners").alias("their_listeners"), bits)
    both = F.col("busy").bitwiseAND(F.col("their_busy"))
    pairs = wanted.select("*", bits).join(others, "bit").where(both.bitwiseAND(F.expr("shiftleft(1L, bit) - 1")) == 0)  # met at their first common bit
    common = F.bit_count(both).cast("long")
    pairs = pairs.withColumn("common_listeners", common).withColumn("similarity", _likeness(common, "listeners", "their_listeners")).where("similarity >= least")
    nearest = F.rank().over(Window.partitionBy(*group).orderBy(F.desc("similarity"), F.desc("common_listeners")))
    pairs = pairs.withColumn("place", nearest).where(F.col("place") <= k + 1).drop("bit", "place", "least")
    theirs = members.select(F.col("artist_id").alias("similar_artist_id"), F.col("busy").alias("their_busy"), F.col("listeners").alias("their_listeners"))
    listed = _first(pairs.join(theirs, ["their_busy", "their_listeners"]), group, k + 1)
    columns = ["artist_id", "similar_artist_id", "common_listeners", "similarity"]
    return unsettled.join(listed.drop("rank"), group).where("artist_id != similar_artist_id").select(*columns)


def _nearest(k: int) -> Callable[[pa.Table], pa.Table]:
    """Compares the artists of two blocks (or of one with itself) by the listeners they share."""

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("artist_id")
        names, block = cell["artist_id"], cell["block"].to_numpy()
        busy, listeners = cell["busy"].to_numpy(), cell["listeners"].to_numpy()
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(cell["users"]).to_numpy())])
        known, users = np.unique(pc.list_flatten(cell["users"]).to_numpy(), return_inverse=True)
        owners = np.repeat(np.arange(len(block)), np.diff(ends))
        low, high = cell["low"][0].as_py(), cell["high"][0].as_py()
        found = []
        for mine, theirs in {(low, high), (high, low)}:
            other = np.flatnonzero(block[owners] == theirs)
            other = other[np.argsort(users[other], kind="stable")]
            first, played = np.searchsorted(users[other], np.arange(len(known) + 1)), owners[other]
            for artist in np.flatnonzero(block == mine):
                own = users[ends[artist]:ends[artist + 1]]
                sizes = first[own + 1] - first[own]
                at = np.repeat(first[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                shared = np.bincount(played[at], minlength=len(block))
                shared[artist] = 0
                near = np.flatnonzero(shared)
                common = shared[near] + np.bitwise_count(busy[near] & busy[artist])
                similarity = common / (listeners[near] + listeners[artist] - common)
                if len(near) > k:
                    kept = similarity >= np.partition(similarity, -k)[-k]
                    near, common, similarity = near[kept], common[kept], similarity[kept]
                best = np.lexsort((near, -common, -similarity))[:k]  # places are in the order of ids
                found.append((np.full(len(best), artist), near[best], common[best], similarity[best]))
        one, other, common, similarity = (np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, int),) * 3 + (np.empty(0),)
        columns = [names.take(pa.array(one)), names.take(pa.array(other)), pa.array(common, pa.int64()), pa.array(similarity)]
        return pa.table(columns, ["artist_id", "similar_artist_id", "common_listeners", "similarity"])

    return compare


def _by_blocks(others: DataFrame, artists: DataFrame, k: int) -> DataFrame:
    """The nearest of each artist in each block, among those it shares a listener of ``others`` with."""
    numbers = others.select("user_id").distinct().withColumn("number", F.monotonically_increasing_id()).checkpoint()
    blocks = max(BLOCKS, -(-others.count() // BLOCK_SIZE))
    lists = others.join(numbers, "user_id").groupBy("artist_id").agg(F.collect_list("number").alias("users"))
    dealt = lists.join(artists, "artist_id").withColumn("block", F.pmod(F.xxhash64("artist_id"), F.lit(blocks)))
    met = dealt.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("met"))
    cells = met.select(F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"), "block", "artist_id", "busy", "listeners", "users")
    return cells.groupBy("low", "high").applyInArrow(_nearest(k), PAIR_SCHEMA)


def artist_similarity(fact: DataFrame, k: int = 10) -> DataFrame:
    """For each artist, the ``k`` others that share the largest part of its listeners: (artist_id,
    rank, similar_artist_id, common_listeners, similarity). Ties go to more common listeners, then to
    the smaller id."""
    checkpoint_root(fact.sparkSession)
    listens = fact.where(F.col("artist_id").isNotNull() & is_known_user("user_id")).select("artist_id", "user_id").distinct().checkpoint()
    busiest = [r.user_id for r in listens.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(BUSIEST).collect()]
    bit = F.lit(0).cast("long")
    for number, user in enumerate(busiest):
        bit = F.when(F.col("user_id") == user, F.lit(1 << number).cast("long")).otherwise(bit)
    artists = listens.groupBy("artist_id").agg(F.sum(bit).alias("busy"), F.count("*").alias("listeners")).checkpoint()

    others = listens.where(~F.col("user_id").isin(busiest))
    found = _first(_by_blocks(others, artists, k), ["artist_id"], k).checkpoint()

    every = found.drop("rank").union(_by_bitmap(artists, found, k))
    # A pair found both ways has its true value where it is greater.
    every = every.groupBy("artist_id", "similar_artist_id").agg(F.max("common_listeners").alias("common_listeners"), F.max("similarity").alias("similarity"))
    return _first(every, ["artist_id"], k).select("artist_id", "rank", "similar_artist_id", "common_listeners", "similarity")


def artist_similarity_job(spark, data_dir: str) -> DataFrame:
    """The ten most similar artists of each artist."""
    return artist_similarity(star.build_fact(*read_inputs(spark, data_dir)))
