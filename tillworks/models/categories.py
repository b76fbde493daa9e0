"""Predict a product's category from its name, using naive Bayes trained on feed titles.

The model is stored as two DataFrames, so there is no limit on vocabulary size or category count.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup_join
from tillworks.sources.folders import materialize

# Additive smoothing: the pseudocount for every word in every category.
_SMOOTHING = 0.5


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes parameters in log space: each category's ``prior`` and ``unseen``-word
    likelihood, and each (word, category) pair's ``gain`` relative to an unseen word."""

    categories: DataFrame
    words: DataFrame

    @classmethod
    def fit(cls, feed_entries: DataFrame) -> "CategoryModel":
        """Fit the model on ``title`` and ``category``, deduplicating repeated product listings."""
        examples = materialize(
            feed_entries.select("id", "title", "category").distinct()
        )
        word_counts = materialize(
            examples.select(
                "category", F.explode(_tokenize_name("title")).alias("word")
            )
            .groupBy("word", "category")
            .count()
        )
        vocab_size = max(word_counts.select("word").distinct().count(), 1)
        smoothed_total = (
            F.sum(F.size(_tokenize_name("title"))) + _SMOOTHING * vocab_size
        )
        categories = examples.groupBy("category").agg(
            F.log(F.count("*")).alias("prior"),
            F.log(_SMOOTHING / smoothed_total).alias("unseen"),
        )
        gain = F.log1p(F.col("count") / _SMOOTHING).cast("decimal(12,9)")
        return cls(
            categories, word_counts.select("word", "category", gain.alias("gain"))
        )

    def predict(self, products: DataFrame) -> DataFrame:
        """Return each product's ``id`` and ``predicted`` category.

        Picks the most likely category that shares a word with the product name, falling back to
        the most common category. Gains are decimals, so identical names get identical sums.
        """
        tokens = products.select("id", F.explode(_tokenize_name("name")).alias("word"))
        known_tokens = lookup_join(
            tokens, self.words.select("word").distinct(), "word", "semi"
        )
        gains = (
            lookup_join(tokens, self.words, "word", "inner")
            .groupBy("id", "category")
            .agg(F.sum("gain").alias("gain"))
            .join(
                known_tokens.groupBy("id").agg(F.count("*").alias("known_words")), "id"
            )
        )
        score = F.col("prior") + F.col("known_words") * F.col("unseen") + F.col("gain")
        best_categories = (
            lookup_join(gains, self.categories, "category", "inner")
            .groupBy("id")
            .agg(F.max_by("category", F.struct(score, "category")).alias("best"))
        )
        fallback_category = self.categories.agg(
            F.max_by("category", F.struct("prior", "category"))
        )
        return products.join(best_categories, "id", "left").select(
            "id", F.coalesce("best", fallback_category.scalar()).alias("predicted")
        )


def accuracy(predictions: DataFrame) -> float | None:
    """Return the accuracy on labelled test products, or None if there are none."""
    test_df = predictions.where((F.col("split") == "test") & F.col("label").isNotNull())
    return test_df.agg(
        F.avg(F.col("label").eqNullSafe(F.col("predicted")).cast("int"))
    ).first()[0]


def _tokenize_name(col_name: str) -> Column:
    # Round-trip through upper case so that 'ß' and 'SS' normalize to the same token.
    casefolded = F.lower(F.upper(F.lower(F.coalesce(col_name, F.lit("")))))
    return F.array_distinct(
        F.regexp_extract_all(casefolded, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
