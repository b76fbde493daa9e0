"""Product recommendations for carts, using an item-item nearest-neighbour co-occurrence model.

A product's score for a cart is the fraction of all carts that contain it, plus a boost from each
product in the cart that has it as a neighbour. Carts are never cross joined with the catalog. A
product without a boost scores on popularity alone, and the most popular products missing from a
cart rank either at the top or just below a product that is already in the cart.

A cart has many more boosts than lines. Neighbours are therefore joined and shuffled as arrays and
exploded only in the task that sums them, and the partition count scales with the number of boosts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.models.holdout import is_test
from tillworks.operators.baskets import (
    PAIRS_PER_ROW,
    Baskets,
    compute_association_rules,
)
from tillworks.operators.carts import LINE_KEY
from tillworks.operators.joins import lookup_join, spread, union_by_name
from tillworks.operators.ranking import add_row_numbers, top_n_per_group
from tillworks.operators.timeline import Timeline, running_count
from tillworks.sources.folders import materialize

SUGGESTIONS = 4
MIN_BOOST = 0.001

# Minimum co-occurrence count for a neighbour, and a smoothing term that shrinks its boost as if
# the source product had appeared in this many more carts without the neighbour.
_MIN_TOGETHER = 2
_DAMPING_CARTS = 5
_MIN_TEST_CART = 3
# Approximate limits on the neighbours per array and on a cart's candidates per salt bucket.
_LIST_LENGTH = 1_000
_LANE_CANDIDATES = 100_000
# Floating-point sums vary slightly between runs, so scores are rounded to keep ties deterministic.
_SCORE_DIGITS = 12

_LISTED = ("rank", "share", "boost")


@dataclass(frozen=True)
class Recommender:
    """Item-item model of boosted ``neighbours`` per product and a ``popularity`` ranking."""

    neighbours: DataFrame
    popularity: DataFrame

    @classmethod
    def fit(
        cls, baskets: Baskets, products: DataFrame, min_boost: float = MIN_BOOST
    ) -> "Recommender":
        """Fit on carts of catalog products, keeping pairs above ``min_boost`` as neighbours."""
        catalog = products.select(F.col("id").alias("product_id"))
        cart_counts = catalog.join(baskets.popularity, "product_id", "left").fillna(
            0, "carts"
        )
        popularity = add_row_numbers(
            cart_counts, [F.desc("carts"), "product_id"], "rank"
        ).select(
            "product_id",
            "rank",
            (F.col("carts") / max(baskets.count, 1)).alias("share"),
        )
        excess_cooccurrences = F.col("together") * (1 - 1 / F.col("lift"))
        antecedent_count = F.col("together") / F.col("confidence")
        boosts = (
            compute_association_rules(baskets, _MIN_TOGETHER)
            .withColumn(
                "boost", excess_cooccurrences / (antecedent_count + _DAMPING_CARTS)
            )
            .where(F.col("boost") > min_boost)
        )
        return cls(boosts.select("product_id", "other_id", "boost"), popularity)

    def popularity_only(self) -> "Recommender":
        """Return a baseline that recommends the most popular products not already in a cart."""
        return Recommender(self.neighbours.where(F.lit(False)), self.popularity)

    def recommend(self, lines: DataFrame, n: int = SUGGESTIONS) -> DataFrame:
        """Return the top ``n`` catalog products for each cart, excluding those already in it."""
        neighbour_lists = materialize(self._neighbour_lists())
        cart_stats = materialize(self._measured_carts(lines, neighbour_lists, n))
        estimated_size = (
            cart_stats.agg(F.zeroifnull(F.sum("candidates"))).first()[0] / PAIRS_PER_ROW
        )
        lines = lookup_join(lines.select(*LINE_KEY), cart_stats, "session_id")
        # Lines with a null session_id match no cart stats and are scored as one unsalted cart.
        lines = lines.fillna({"lanes": 1, "floor": 0})
        held = lookup_join(lines, self.popularity, "product_id", "inner").withColumn(
            "held", F.lit(1)
        )
        boosted = lookup_join(lines, neighbour_lists, "product_id", "inner")
        # A salted cart's candidates go to different partitions, so explode them before the shuffle.
        is_salted = F.col("lanes") > 1
        single_candidates = union_by_name(
            held,
            self._popular_candidates(held, cart_stats, n),
            _explode_parallel_lists(boosted.where(is_salted)),
        ).withColumns({name: F.array(name) for name in _LISTED})
        salt = F.pmod(F.col("rank")[0], F.col("lanes")).alias("lane")
        candidates = union_by_name(boosted.where(~is_salted), single_candidates).select(
            "session_id", salt, "floor", "held", *_LISTED
        )
        score_upper_bound = (
            F.col("share") + F.greatest("boost", F.lit(0)) + 10.0 ** (1 - _SCORE_DIGITS)
        )
        scored = (
            _explode_parallel_lists(
                spread(candidates, "session_id", "lane", size=estimated_size)
            )
            .groupBy("session_id", "lane", "rank")
            .agg(
                F.zeroifnull(F.sum("boost")).alias("boost"),
                *(F.max(name).alias(name) for name in ("share", "floor", "held")),
            )
            .where(F.col("held").isNull() & (score_upper_bound >= F.col("floor")))
            .withColumn(
                "score", F.round(F.col("share") + F.col("boost"), _SCORE_DIGITS)
            )
        )
        order = [F.desc("score"), "rank"]
        top_per_bucket = top_n_per_group(scored, ["session_id", "lane"], order, n)
        top_per_cart = top_n_per_group(
            top_per_bucket.drop("place"), ["session_id"], order, n
        )
        recommendations = lookup_join(top_per_cart, self.popularity, "rank")
        return recommendations.select("session_id", "place", "product_id", "score")

    def _neighbour_lists(self) -> DataFrame:
        """Collect each product's neighbours into parallel arrays, splitting long ones over rows."""
        chunk_counts = self.neighbours.groupBy("product_id").agg(
            F.ceil(F.count("*") / _LIST_LENGTH).alias("parts")
        )
        neighbour_ranks = self.popularity.withColumnRenamed("product_id", "other_id")
        return (
            lookup_join(
                lookup_join(self.neighbours, neighbour_ranks, "other_id", "inner"),
                chunk_counts,
                "product_id",
            )
            .groupBy("product_id", F.pmod(F.hash("other_id"), F.col("parts")))
            .agg(F.collect_list(F.struct(*_LISTED)).alias("list"))
            .select(
                "product_id", *(F.col("list")[name].alias(name) for name in _LISTED)
            )
        )

    def _measured_carts(
        self, lines: DataFrame, neighbour_lists: DataFrame, n: int
    ) -> DataFrame:
        """Compute each cart's ``size``, ``candidates``, salt buckets (``lanes``) and ``floor``.

        At least ``n`` of the top ``size + n`` products are not in the cart, so the share of the
        product at that rank is a lower bound (``floor``) on the score of any recommendation.
        """
        neighbour_counts = neighbour_lists.groupBy("product_id").agg(
            F.sum(F.size("rank")).alias("length")
        )
        candidate_count = F.sum(F.zeroifnull("length") + 1) + n
        carts = (
            lookup_join(lines, neighbour_counts, "product_id")
            .groupBy("session_id")
            .agg(F.count("*").alias("size"), candidate_count.alias("candidates"))
            .withColumn("rank", F.col("size") + n)
        )
        num_buckets = F.ceil(F.col("candidates") / _LANE_CANDIDATES)
        return lookup_join(carts, self.popularity, "rank").select(
            "session_id",
            "size",
            "candidates",
            F.when(F.col("session_id").isNull(), 1)
            .otherwise(num_buckets)
            .alias("lanes"),
            F.zeroifnull("share").alias("floor"),
        )

    def _popular_candidates(
        self, held: DataFrame, cart_stats: DataFrame, n: int
    ) -> DataFrame:
        # The n most popular products not in the cart are all within the top (cart size + n).
        near_top = held.where(F.col("rank") < F.col("size") + n)
        start_ranks = union_by_name(near_top, cart_stats.withColumn("rank", F.lit(0)))
        next_ranks = F.explode(F.sequence(F.col("rank") + 1, F.col("rank") + n)).alias(
            "rank"
        )
        candidate_ranks = start_ranks.select("session_id", "lanes", "floor", next_ranks)
        max_rank = cart_stats.agg(F.zeroifnull(F.max("size"))).first()[0] + 2 * n
        return lookup_join(
            candidate_ranks,
            self.popularity.where(F.col("rank") <= max_rank),
            "rank",
            "inner",
        )


def _explode_parallel_lists(df: DataFrame) -> DataFrame:
    """Explode the parallel ``rank``, ``share`` and ``boost`` arrays into one row per index."""
    other_columns = (name for name in df.columns if name != "rank")
    exploded = df.select(*other_columns, F.posexplode("rank").alias("index", "rank"))
    elements = {name: F.get(name, F.col("index")) for name in ("share", "boost")}
    return exploded.withColumns(elements).drop("index")


def select_holdout_lines(lines: DataFrame) -> DataFrame:
    """Hold out the line with the lower median product id from each test cart of three or more."""
    below, above = F.col("below"), F.col("above")
    return (
        Timeline.of(lines.where(is_test("session_id")), ["session_id"], ["product_id"])
        .running(below=running_count(inclusive=False))
        .alongside(backwards=True, above=running_count(inclusive=False))
        .rows()
        .where((above - below).isin(0, 1) & (above + below + 1 >= _MIN_TEST_CART))
        .select(*LINE_KEY)
    )


def hit_rate(recommendations: DataFrame, holdout: DataFrame) -> float | None:
    """Return the fraction of holdout lines that were recommended, or None if there are none."""
    joined = holdout.join(recommendations, LINE_KEY, "left")
    return joined.agg(F.avg(F.col("place").isNotNull().cast("int"))).first()[0]
