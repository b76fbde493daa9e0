"""Market basket analysis: exact product co-occurrence counts over carts of any size.

Only regular carts are self-joined, which bounds the number of pairs per line. Large carts use a
bitmap index instead: each product has one bitmask per block of 64 carts (the ``shelf`` column),
and the popcount of two products' intersected bitmaps is added to their pair count. The index only
pays off when there are many pairs, so a small number of large carts is broadcast instead.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.carts import LINE_KEY
from tillworks.operators.joins import lookup_join, spread, union_by_name
from tillworks.operators.ranking import add_row_numbers, top_n_per_group
from tillworks.sources.folders import materialize

# A cart with more lines than this is considered large.
LARGE_CART_THRESHOLD = 256
# Broadcast the large carts if they have at most this many pairs in total (under 80,000 lines).
FEW_PAIRS = 10_000_000
# Number of salt buckets that each product's pairs are split into on the broadcast path.
_NUM_SALTS = 16
# Number of reference products used to compute a lower bound on each product's top pair counts.
_NUM_REFERENCE_PRODUCTS = 64
# Id pairs are narrow, so this many count as one regular row when sizing partitions.
PAIRS_PER_ROW = 4

_PAIR_COLUMNS = ["product_id", "other_id"]


@dataclass(frozen=True)
class Baskets:
    """Carts represented as sets of products, with summary statistics.

    Attributes:
        lines: One row per session and product.
        count: The number of carts.
        popularity: The number of ``carts`` that contain each product.
        large_carts: The large carts with their ``size``, or None if there are none.
        large_pairs: A tight upper bound on the total number of pairs in large carts.
        ordinary_pairs: The same bound for regular carts.
    """

    lines: DataFrame
    count: int
    popularity: DataFrame
    large_carts: DataFrame | None
    large_pairs: float
    ordinary_pairs: float

    @classmethod
    def of(
        cls, carts: DataFrame, large_cart_threshold: int = LARGE_CART_THRESHOLD
    ) -> "Baskets":
        """Compute basket statistics from carts with one row per session and product."""
        lines = materialize(carts.select(*LINE_KEY))
        sizes = lines.groupBy("session_id").agg(F.count("*").alias("size"))
        is_large = F.col("size") > large_cart_threshold
        pair_aggs = (
            F.sum(F.when(condition, F.pow("size", 2) / 2))
            for condition in (is_large, ~is_large)
        )
        totals = sizes.agg(F.count("*"), *map(F.zeroifnull, pair_aggs))
        count, large_pairs, ordinary_pairs = totals.first()
        return cls(
            lines,
            count,
            materialize(lines.groupBy("product_id").agg(F.count("*").alias("carts"))),
            sizes.where(is_large) if large_pairs else None,
            large_pairs,
            ordinary_pairs,
        )


def top_co_occurring_products(
    baskets: Baskets, n: int = 4, min_count: int = 3
) -> DataFrame:
    """Return the top ``n`` co-occurring products for each product, with confidence and lift."""
    pairs = _count_frequent_pairs(baskets, min_count, top=n)
    top_pairs = top_n_per_group(
        pairs, ["product_id"], [F.desc("together"), "other_id"], n
    )
    return _add_confidence_and_lift(
        top_pairs.select("product_id", "place", "other_id", "together"), baskets
    )


def compute_association_rules(baskets: Baskets, min_count: int) -> DataFrame:
    """Return all pairs found in at least ``min_count`` carts of any size, with confidence and lift."""
    return _add_confidence_and_lift(_count_frequent_pairs(baskets, min_count), baskets)


def find_frequent_itemsets(
    baskets: Baskets,
    max_size: int = 4,
    min_carts: int = 3,
    inverse_min_support: int = 1_000,
) -> DataFrame:
    """Find the itemsets of two to ``max_size`` products that meet the minimum support.

    An itemset must appear in at least ``min_carts`` carts and in at least one of every
    ``inverse_min_support`` carts.

    Itemsets are extended one product at a time. A candidate must be in the same cart and form a
    frequent pair with every existing member. The intermediate arrays contain only frequent
    products, so their length is at most ``inverse_min_support`` times the mean cart size,
    regardless of the number of carts.
    """
    min_count = max(min_carts, -(-baskets.count // inverse_min_support))
    pairs = materialize(
        _count_frequent_pairs(baskets, min_count).where(
            F.col("product_id") < F.col("other_id")
        )
    )
    neighbors = pairs.groupBy("product_id").agg(
        F.collect_list("other_id").alias("partners")
    )
    paired_products = pairs.select(
        F.explode(F.array(*_PAIR_COLUMNS)).alias("product_id")
    ).distinct()

    def extend_itemsets(itemsets: DataFrame) -> DataFrame:
        exploded = itemsets.withColumn("product_id", F.explode("options"))
        return exploded.withColumn(
            "items", F.array_append("items", F.col("product_id"))
        )

    def prune_extensions(itemsets: DataFrame) -> DataFrame:
        joined = lookup_join(
            itemsets.where(F.size("options") > 1), neighbors, "product_id", "inner"
        )
        return joined.select(
            "items", F.array_intersect("options", "partners").alias("options")
        )

    carts = (
        lookup_join(baskets.lines, paired_products, "product_id", "semi")
        .groupBy("session_id")
        .agg(F.collect_list("product_id").alias("options"))
        .select(F.array().cast("array<bigint>").alias("items"), "options")
    )
    candidates = extend_itemsets(
        prune_extensions(spread(extend_itemsets(carts), "items", "options"))
    )
    frequent_itemsets = [
        pairs.select(
            F.array(*_PAIR_COLUMNS).alias("items"), F.col("together").alias("carts")
        )
    ]
    for _ in range(max_size - 2):
        candidates = extend_itemsets(prune_extensions(candidates))
        counts = candidates.groupBy("items").agg(F.count("*").alias("carts"))
        frequent_itemsets.append(materialize(counts.where(F.col("carts") >= min_count)))
        candidates = lookup_join(candidates, frequent_itemsets[-1], "items", "semi")
    return union_by_name(*frequent_itemsets).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        "carts",
        F.try_divide("carts", F.lit(baskets.count)).alias("support"),
    )


def _add_confidence_and_lift(pairs: DataFrame, baskets: Baskets) -> DataFrame:
    confidence = F.col("together") / F.col("carts")
    with_counts = lookup_join(pairs, baskets.popularity, "product_id")
    return lookup_join(
        with_counts, baskets.popularity.toDF("other_id", "other_carts"), "other_id"
    ).select(
        *pairs.columns,
        confidence.alias("confidence"),
        (confidence * baskets.count / F.col("other_carts")).alias("lift"),
    )


def _count_frequent_pairs(
    baskets: Baskets, min_count: int, top: int | None = None
) -> DataFrame:
    """Count the pairs that co-occur in at least ``min_count`` carts, in both directions.

    If ``top`` is set, a pair that co-occurs only in large carts may be omitted unless it ranks
    within the first ``top`` for its product.
    """
    frequent_products = baskets.popularity.where(F.col("carts") >= min_count)
    lines = lookup_join(baskets.lines, frequent_products, "product_id", "semi")
    size_hint = baskets.ordinary_pairs / PAIRS_PER_ROW
    if baskets.large_carts is None:
        return _count_regular_cart_pairs(lines, size_hint).where(
            F.col("together") >= min_count
        )

    regular_counts = _count_regular_cart_pairs(
        lookup_join(lines, baskets.large_carts, "session_id", "anti"), size_hint
    )
    if baskets.large_pairs <= FEW_PAIRS:
        large_cart_lines = lookup_join(lines, baskets.large_carts, "session_id", "semi")
        counts = _add_small_cart_counts(
            regular_counts,
            large_cart_lines,
            size_hint + baskets.large_pairs / PAIRS_PER_ROW,
        )
        return _symmetrize_pairs(counts.where(F.col("together") >= min_count))

    ranked_carts = add_row_numbers(
        baskets.large_carts, [-F.col("size"), "session_id"], "cart_no", start=0
    )
    cart_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (F.col("cart_no") % 64).cast("int")
    )
    bitmaps = materialize(
        lookup_join(lines, ranked_carts, "session_id", "inner")
        .groupBy("product_id", F.shiftright("cart_no", 6).alias("shelf"))
        .agg(F.bit_or(cart_bit).alias("mask"))
    )
    combined = union_by_name(
        _add_large_cart_counts(regular_counts, bitmaps),
        _count_large_cart_pairs(bitmaps, min_count, top),
    )
    counts = combined.groupBy(*_PAIR_COLUMNS).agg(F.max("together").alias("together"))
    return counts.where(F.col("together") >= min_count)


def _count_regular_cart_pairs(lines: DataFrame, size_hint: float) -> DataFrame:
    by_cart = spread(lines, "session_id", size=size_hint)
    return _symmetrize_pairs(
        by_cart.join(by_cart.withColumnRenamed("product_id", "other_id"), "session_id")
        .where(F.col("product_id") < F.col("other_id"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("together"))
    )


def _add_small_cart_counts(
    pairs: DataFrame, lines: DataFrame, size_hint: float
) -> DataFrame:
    """Add pair counts from large carts with at most ``FEW_PAIRS`` pairs, using a broadcast join.

    Returns only pairs with ``product_id < other_id``. Lines are expanded into pairs in the same
    task that aggregates them, so the expanded pairs are never shuffled.
    """

    def compute_salt(product_col: str) -> Column:
        return F.pmod(F.hash(product_col), F.lit(_NUM_SALTS))

    broadcast_lines = F.broadcast(lines.select(*LINE_KEY).toDF("cart", "partner"))
    same_cart_and_salt = (F.col("session_id") == F.col("cart")) & (
        F.col("lane") == compute_salt("partner")
    )
    salted_lines = lines.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    combined = union_by_name(
        pairs.withColumn("lane", compute_salt("other_id")), salted_lines
    )
    return (
        spread(combined, "product_id", "lane", size=size_hint)
        .join(
            broadcast_lines,
            same_cart_and_salt & (F.col("product_id") < F.col("partner")),
            "left",
        )
        .withColumn("other_id", F.coalesce("other_id", "partner"))
        .where(F.col("product_id") < F.col("other_id"))
        .groupBy(*_PAIR_COLUMNS, "lane")
        .agg(F.sum(F.coalesce("together", F.lit(1))).alias("together"))
        .drop("lane")
    )


def _add_large_cart_counts(pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add large-cart co-occurrences to each pair's count, scanning the shorter of its bitmaps."""
    block_counts = bitmaps.groupBy("product_id").agg(F.count("*").alias("shelves"))
    indexed_pairs = lookup_join(pairs, block_counts, "product_id", "inner")
    indexed_pairs = lookup_join(
        indexed_pairs,
        block_counts.toDF("other_id", "other_shelves"),
        "other_id",
        "inner",
    )
    pair_ids = F.array(*_PAIR_COLUMNS)
    pair_ids = F.when(F.col("shelves") <= F.col("other_shelves"), pair_ids).otherwise(
        F.reverse(pair_ids)
    )
    pair_masks = indexed_pairs.select(
        *_PAIR_COLUMNS, pair_ids[0].alias("short"), pair_ids[1].alias("long")
    )
    pair_masks = lookup_join(
        pair_masks, bitmaps.toDF("short", "shelf", "mask"), "short", "inner"
    )
    pair_masks = lookup_join(
        pair_masks,
        bitmaps.toDF("long", "shelf", "other_mask"),
        ["long", "shelf"],
        "inner",
    )
    partial_counts = union_by_name(
        pairs,
        pair_masks.select(
            *_PAIR_COLUMNS, F.bit_count(_mask_intersection()).alias("together")
        ),
    )
    return partial_counts.groupBy(*_PAIR_COLUMNS).agg(
        F.sum("together").alias("together")
    )


def _count_large_cart_pairs(
    bitmaps: DataFrame, min_count: int, top: int | None
) -> DataFrame:
    """Count the pairs that reach ``min_count`` in large carts alone.

    Products with identical bitmaps form a group (``family``), and only its representative, the
    lowest id (``head``), is compared. Ties are broken by lowest id, so only the first few members
    of the first few groups can rank in a product's ``top`` based on large carts alone.
    """
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "shelf", "mask")) for seed in (0, 1))
    )
    products = (
        bitmaps.groupBy("product_id")
        .agg(fingerprint.alias("family"), F.sum(F.bit_count("mask")).alias("carts"))
        .where(F.col("carts") >= min_count)
    )
    representatives = products.groupBy("family").agg(F.min("product_id").alias("head"))
    members = materialize(
        lookup_join(products, representatives, "family", "inner").drop("family")
    )
    representatives = members.where(F.col("head") == F.col("product_id"))
    bitmaps = bitmaps.join(representatives, "product_id", "semi")
    members = members.select("head", "product_id")
    lower_bounds = (
        _compute_count_lower_bounds(bitmaps, representatives, top + 1) if top else None
    )
    overlaps = _count_bitmap_overlaps(bitmaps, min_count, lower_bounds)

    def limit_per_key(df: DataFrame, key: str, *order_by: Column | str) -> DataFrame:
        # Keep one extra row because self-pairs are filtered out later.
        return (
            top_n_per_group(df, [key], order_by, top + 1).drop("place") if top else df
        )

    overlaps = overlaps.toDF("head", "other_head", "together")
    overlaps = limit_per_key(overlaps, "head", F.desc("together"), "other_head")
    other_members = limit_per_key(
        members.toDF("other_head", "other_id"), "other_head", "other_id"
    )
    candidates = lookup_join(overlaps, other_members, "other_head", "inner")
    pairs = lookup_join(
        members,
        limit_per_key(candidates, "head", F.desc("together"), "other_id"),
        "head",
        "inner",
    )
    return pairs.where(F.col("product_id") != F.col("other_id")).select(
        *_PAIR_COLUMNS, "together"
    )


def _compute_count_lower_bounds(
    bitmaps: DataFrame, representatives: DataFrame, rank: int
) -> DataFrame:
    """Compute a lower bound (``floor``) on each product's pair count at the given rank."""
    reference_products = representatives.orderBy(F.desc("carts"), "product_id").limit(
        _NUM_REFERENCE_PRODUCTS
    )
    reference_bitmaps = bitmaps.join(reference_products, "product_id", "semi").toDF(
        "other_id", "shelf", "other_mask"
    )
    by_pair = lookup_join(bitmaps, reference_bitmaps, "shelf", "inner").groupBy(
        *_PAIR_COLUMNS
    )
    counts = by_pair.agg(F.sum(F.bit_count(_mask_intersection())).alias("floor"))
    top_counts = top_n_per_group(counts, ["product_id"], [F.desc("floor")], rank)
    return top_counts.where(F.col("place") == rank).select("product_id", "floor")


def _count_bitmap_overlaps(
    bitmaps: DataFrame, min_count: int, lower_bounds: DataFrame | None
) -> DataFrame:
    """Count the pairs, including self-pairs, whose bitmaps share at least ``min_count`` carts.

    A pair is emitted once per block, at its highest shared bit, and only if its count can still
    reach the lower bound of one of its products. A frequent pair cannot occur solely in the
    ``min_count - 1`` largest carts, so those are counted but excluded from candidate generation.
    """
    prefix_mask = F.when(
        F.col("shelf") == 0, 2 ** min(min_count - 1, 63) - 1
    ).otherwise(0)
    prefix_mask = F.col("mask").bitwiseAND(prefix_mask)
    bitmaps = bitmaps.withColumns(
        {"largest": prefix_mask, "mask": F.col("mask") - prefix_mask}
    )
    with_bounds = union_by_name(
        bitmaps.withColumn("floor", F.lit(min_count)), lower_bounds
    )
    totals = with_bounds.groupBy("product_id").agg(
        F.max("largest").alias("largest"),
        F.sum(F.bit_count("mask")).alias("searched"),
        F.max("floor").alias("floor"),
    )
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda pos: F.bit_get("mask", pos) == 1
    )
    other_blocks_count = F.col("searched") - F.bit_count("mask")
    exploded = materialize(
        bitmaps.drop("largest").join(totals, "product_id")
    ).withColumns({"elsewhere": other_blocks_count, "place": F.explode(set_bits)})
    compared_columns = "mask", "largest", "elsewhere", "floor"
    other_columns = (F.col(name).alias(f"other_{name}") for name in compared_columns)
    other_side = exploded.select(
        "shelf", "place", F.col("product_id").alias("other_id"), *other_columns
    )
    block_overlap = F.bit_count(_mask_intersection())
    prefix_overlap = F.bit_count(F.col("largest").bitwiseAND(F.col("other_largest")))
    upper_bound = (
        block_overlap + prefix_overlap + F.least("elsewhere", "other_elsewhere")
    )
    return _symmetrize_pairs(
        lookup_join(
            spread(exploded, "product_id"), other_side, ["shelf", "place"], "inner"
        )
        .where(F.col("product_id") <= F.col("other_id"))
        .where(
            F.call_function("shiftrightunsigned", _mask_intersection(), F.col("place"))
            == 1
        )
        .where(upper_bound >= F.least("floor", "other_floor"))
        .groupBy(*_PAIR_COLUMNS)
        .agg((F.sum(block_overlap) + F.max(prefix_overlap)).alias("together"))
        .where(F.col("together") >= min_count)
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    first, second = (F.col(name) for name in _PAIR_COLUMNS)
    swapped = F.struct(second.alias("product_id"), first.alias("other_id"))
    directed_pairs = pairs.select(
        F.posexplode(F.array(F.struct(*_PAIR_COLUMNS), swapped)), "together"
    )
    directed_pairs = directed_pairs.select("pos", "col.*", "together")
    return directed_pairs.where((F.col("pos") == 0) | (first != second)).drop("pos")


def _mask_intersection() -> Column:
    return F.col("mask").bitwiseAND(F.col("other_mask"))
