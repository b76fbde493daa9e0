"""Approximate aggregations using sketches whose size is independent of traffic volume."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.requests import is_page_request, query_param, routed_page
from tillworks.functions.text import email_key
from tillworks.functions.times import explode_report_periods, utc_day
from tillworks.operators.joins import lookup_join
from tillworks.sources.folders import materialize

PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The rank error of a quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 5_000
# With this many counters, the error in a key's hit count is below 0.05% of all rows.
_MAX_TRACKED_KEYS = 6_000
# Per-task top-k sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256
# Four emails of five bits each in a 64-bit word give about 0.5% false positives.
_EMAILS_PER_WORD = 4
_BITS_PER_EMAIL = 5
_WORDS_PER_FILE = 4_000_000


def build_daily_visitor_sketches(
    requests_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the sessions for each ``day`` and ``page``.

    Sketches in ``existing_df`` are merged in. The merge is idempotent, so they may safely cover
    some of the same requests.
    """
    sketches_df = requests_df.groupBy(
        utc_day().alias("day"), routed_page().alias("page")
    ).agg(F.hll_sketch_agg("session_id", _HLL_PRECISION).alias("sketch"))
    if existing_df is None:
        return sketches_df
    combined_df = sketches_df.unionByName(existing_df)
    return combined_df.groupBy("day", "page").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_visitor_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct sessions per period and page, and for 'ALL' pages, from daily sketches."""
    return (
        sketches_df.select("*", explode_report_periods(F.col("day")))
        .withColumn("page", _explode_with_all("page"))
        .groupBy("level", "period", "page")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sessions"))
    )


def estimate_subtotal_quantiles(
    carts_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of ``subtotal`` per ``shipping`` option and for 'ALL' carts."""
    subtotals_df = materialize(carts_df.select("shipping", "subtotal")).withColumns(
        {
            "shipping": _explode_with_all("shipping"),
            "estimate": F.col("subtotal").cast("double"),
        }
    )
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("estimate", fractions, _QUANTILE_ACCURACY)
    estimates_df = (
        subtotals_df.groupBy("shipping")
        .agg(
            F.count("*").alias("carts"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("at"),
        )
        .select("shipping", "carts", F.explode("at").alias("percentile", "estimate"))
    )
    # The sketch uses doubles, so join its few estimates back to the carts to get exact amounts.
    return (
        subtotals_df.join(F.broadcast(estimates_df), ["shipping", "estimate"])
        .groupBy("shipping", "percentile", "carts")
        .agg(F.min("subtotal").alias("subtotal"))
    )


def find_hot_keys(requests_df: DataFrame, min_share: float = 0.009) -> DataFrame:
    """Find the sessions and raw product ids with an estimated hit share of at least ``min_share``.

    Duplicate deliveries are counted, since they also add server load.
    """
    keys = F.create_map(
        F.lit("session"),
        F.col("session_id").cast("string"),
        F.lit("product"),
        F.when(is_page_request("product"), query_param("id")),
    )
    max_tracked_keys = F.lit(_MAX_TRACKED_KEYS)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked_keys
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * int(1 / min_share))
    )
    return (
        requests_df.select(F.explode(keys).alias("kind", "key"))
        .where(F.col("key").isNotNull())
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("kind", "merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("key"), max_tracked_keys
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
        .groupBy("kind")
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select("kind", "total", F.inline(top_k).alias("hot_key", "hits"))
        .where(F.col("hits") >= min_share * F.col("total"))
        .drop("total")
    )


@dataclass(frozen=True)
class EmailFilter:
    """A Bloom filter of emails, stored as a table of 64-bit words so no node has to hold it all.

    All bits for an email fall in the same word, so a membership test takes a single join.
    """

    words: DataFrame
    word_count: int

    @classmethod
    def of(cls, users_df: DataFrame) -> "EmailFilter":
        """Build the filter from the emails of all existing accounts."""
        word_count = users_df.count() // _EMAILS_PER_WORD + 1
        words_df = (
            _add_bloom_hashes(
                users_df.select(email_key().alias("email_key")).dropna(), word_count
            )
            .groupBy("word_no")
            .agg(F.bit_or("mask").alias("bits"))
            .repartitionByRange(word_count // _WORDS_PER_FILE + 1, "word_no")
            .sortWithinPartitions("word_no")
        )
        return cls(words_df, word_count)

    def test(self, df: DataFrame) -> DataFrame:
        """Add ``maybe_taken`` for each row's ``email_key``. There are no false negatives."""
        probed_df = lookup_join(
            _add_bloom_hashes(df, self.word_count), self.words, "word_no"
        )
        all_bits_set = F.zeroifnull("bits").bitwiseAND(F.col("mask")) == F.col("mask")
        return probed_df.select(*df.columns, all_bits_set.alias("maybe_taken"))


def _add_bloom_hashes(df: DataFrame, word_count: int) -> DataFrame:
    one = F.lit(1).cast("bigint")
    mask = F.lit(0).cast("bigint")
    for salt in range(_BITS_PER_EMAIL):
        bit_index = F.pmod(F.hash("email_key", F.lit(salt)), F.lit(64))
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_index))
    word_index = F.pmod(F.xxhash64("email_key"), F.lit(word_count))
    return df.withColumns({"word_no": word_index, "mask": mask})


def _explode_with_all(col_name: str) -> Column:
    return F.explode(F.array(col_name, F.lit("ALL")))
