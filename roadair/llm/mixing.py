"""Mix sources to target weights by Poisson replication.

A source whose target share is above its present share is repeated, one below
is thinned out. Each document's number of copies is a Poisson draw whose mean
is the source's repetition rate; the draw inverts the distribution at a uniform
number hashed from the seed and the document's id, so a rerun gives the same
mix. The copies are then dealt out over the whole output in hashed order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadair.llm.stored import stored


def tempered_weights(docs: DataFrame, source: str = "source", exponent: float = 0.5) -> DataFrame:
    """Target weight of each source: its number of documents to the power ``exponent``.

    1 keeps the present mix, 0 gives every source the same share.
    """
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, total: int | None = None, source: str = "source") -> DataFrame:
    """Mean copies of a document by ``source``, so that the sources' shares become ``weights`` and the mix has ``total`` rows.

    ``total``: as many rows as ``docs`` unless given. Sources that ``docs``
    lacks get no share; those without a weight, or with one not above 0, get rate 0.
    """
    sizes = docs.groupBy(F.col(source).alias("name")).agg(F.count("*").alias("size"))
    targets = weights.groupBy("source").agg(F.max("weight").alias("weight"))
    joined = sizes.join(targets, F.col("name").eqNullSafe(F.col("source")), "left").select(
        F.col("name").alias("source"), "size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    sums = joined.agg(F.sum("size").alias("all"), F.sum("weight").alias("weights"))
    wanted = F.lit(total) if total is not None else F.col("all")
    rate = F.when(F.col("weights") > 0, F.col("weight") / F.col("weights") * wanted / F.col("size")).otherwise(0.0)
    return joined.crossJoin(F.broadcast(sums)).select("source", rate.alias("rate"))  # sums is a single row


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... copies, until the rest is below what a double can tell.

    Terms are summed from their logarithms, so that large rates don't vanish.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 24).cast("int")
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k.cast("double"))
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda s: s["steps"]))


def uniform(seed: int, *columns: Column) -> Column:
    """A number from 0 up to 1, hashed from the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 11, doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """Each document as often as its Poisson draw says, in an order that mixes all sources.

    Columns are those of ``docs``. Rows with the same id share one draw,
    and those without an id draw by all their columns; a null source is a source like any other; a source that ``rates``
    lacks is left out. An empty table stays empty.
    """
    # Written first, so that its size is known before the join: a small table is broadcast and no text moves for it.
    steps = stored(rates.where("rate > 0").select(F.col("source").alias("name"), poisson_steps(F.col("rate")).alias("steps")), "mix-steps")
    given = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.col(source).alias("own"), F.col(doc_id).alias("id"))
    drawn = given.join(steps, F.col("own").eqNullSafe(F.col("name"))).withColumn(
        "u", uniform(seed, F.col("id"), F.when(F.col("id").isNull(), F.xxhash64("row"))))
    copies = F.size(F.filter("steps", lambda step: step <= F.col("u")))
    counted = drawn.select("row", "id", copies.alias("copies")).where("copies > 0")
    repeated = counted.select("row", "id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "id", "copy", F.xxhash64("row"))
    return repeated.select("row", place.alias("place")).repartition("place").sortWithinPartitions("place").select("row.*")
