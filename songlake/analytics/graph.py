"""Artist influence: a damped random walk over the graph of which artist's song followed
which within listening sessions (PageRank with uniform teleport).

The walk runs as distributed power iteration on DataFrames: each step joins the rank
vector to the weighted edge list and sums contributions per target artist. Rank mass on
artists without out-edges is spread uniformly. Each step's rank table is checkpointed to
the shared checkpoint folder (a step reads the previous ranks twice, so an unbroken plan
would double in size every step), and one small aggregate per step yields both the change
that decides convergence and the dangling mass the next step spreads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlake.operators import hour_bucket, with_neighbour, with_position
from songlake.plans import star
from songlake.session import checkpoint_root
from songlake.sources.tables import read_inputs

DAMPING = 0.85


def transition_edges(fact: DataFrame) -> DataFrame:
    """Weighted artist-to-artist edges: within each (user_id, session_id), each fact row and
    the next one in (start_time, song_id) order give an edge (self-edges included)."""
    rows = fact.where(F.col("artist_id").isNotNull() & F.col("start_time").isNotNull()).select(
        "user_id", "session_id", "start_time", "song_id", "artist_id", "level", "location", "user_agent",
        F.unix_millis("start_time").alias("_ms"),
    )
    order = [F.col(c).asc_nulls_last() for c in ("start_time", "song_id", "artist_id", "level", "location", "user_agent")]
    paired = with_neighbour(rows, ["user_id", "session_id"], order, hour_bucket("_ms"), ["artist_id"]).where(
        F.col("next_artist_id").isNotNull()
    )
    return paired.groupBy(F.col("artist_id").alias("src"), F.col("next_artist_id").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def artist_influence_rank(
    fact: DataFrame, damping: float = DAMPING, tolerance: float = 2e-7, max_steps: int = 500
) -> DataFrame:
    """Stationary score of every artist of the session graph, with rank 1 the highest score
    (ties by artist_id). Scores sum to 1 and are within ``tolerance`` of the exact vector:
    iteration stops once the L1 change of a step bounds the remaining error."""
    spark = fact.sparkSession
    checkpoint_root(spark)
    nodes_src = fact.where(F.col("artist_id").isNotNull() & F.col("start_time").isNotNull())
    nodes = nodes_src.select(F.col("artist_id").alias("node")).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "artist_id string, score double, rank int")
    edges = transition_edges(fact).checkpoint()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    links = links.checkpoint()
    # Artists without out-edges hand all their mass to the uniform jump.
    nodes = nodes.join(out_weight.select(F.col("src").alias("node"), F.lit(0).alias("_has_out")), "node", "left")
    nodes = nodes.select("node", F.col("_has_out").isNull().cast("double").alias("dangling")).checkpoint()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("r")).checkpoint()
    dangling_mass = nodes.agg(F.sum("dangling")).first()[0] / n
    # The L1 error after a step is at most change * d / (1 - d).
    stop = tolerance * (1 - damping) / damping
    for _ in range(max_steps):
        # Mass that does not follow an edge (the jump, and all mass of dangling artists) is
        # spread evenly; every artist with out-edges passes on exactly d times its rank.
        spread = (1.0 - damping + damping * dangling_mass) / n
        flow = links.join(ranks.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("r") * F.col("p")).alias("inflow")
        )
        new_ranks = nodes.join(flow, "node", "left").select(
            "node", "dangling", (F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0)) + F.lit(spread)).alias("r")
        ).checkpoint()
        stats = new_ranks.join(ranks.withColumnRenamed("r", "old"), "node").agg(
            F.sum(F.abs(F.col("r") - F.col("old"))).alias("change"),
            F.sum(F.col("r") * F.col("dangling")).alias("dangling_mass"),
        ).first()
        ranks = new_ranks.select("node", "r")
        dangling_mass = stats.dangling_mass
        if stats.change < stop:
            break
    else:
        raise RuntimeError(f"the ranks have not settled after {max_steps} steps; allow more for a damping of {damping}")
    ranked = ranks.select(F.col("node").alias("artist_id"), F.col("r").alias("score"))
    # Buckets of the score follow the rank order, so ranks are numbered per bucket and offset
    # by the sizes of the buckets before it.
    bucket = F.floor(-F.col("score") * F.lit(1e6))
    numbered = with_position(ranked, [], [F.col("score").desc(), F.col("artist_id")], bucket, name="rank")
    return numbered.select("artist_id", "score", F.col("rank").cast("int").alias("rank"))


def artist_influence_rank_job(spark, data_dir: str) -> DataFrame:
    """Artists ranked by how often listening flows to them next."""
    log, catalog = read_inputs(spark, data_dir)
    return artist_influence_rank(star.build_fact(log, catalog))
