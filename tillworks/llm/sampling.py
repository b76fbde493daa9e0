"""Size-bounded stratified sampling of labelled documents for training classifiers."""

from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.steps import draw, stored
from tillworks.llm.subwords import valid_utf8_text

MAX_LABELS = 500


class LabelledSample(NamedTuple):
    """Sampled rows with ``doc_id``, ``label``, ``text`` and ``draw``, a pseudorandom sort key.

    ``draws`` maps each label to its ascending draws, and ``sizes`` to its pre-sampling row count.
    """

    rows: DataFrame
    draws: dict[Any, list[float]]
    sizes: dict[Any, int]

    def first(self, rows_per_label: int) -> DataFrame:
        """Return the subsample with the lowest ``rows_per_label`` draws for each label."""
        cutoffs = {
            label: draws[:rows_per_label][-1] for label, draws in self.draws.items()
        }
        return self.rows.where(F.col("draw") <= _lookup_by_label(cutoffs))


def stratified_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_chars: int
) -> LabelledSample:
    """Sample whole documents by a hash of their id, splitting the limits evenly across labels.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null in either column, no matching document
    or an empty text are dropped, and the rest are deduplicated. Sampling for a label stops after
    the text that reaches or exceeds its share of ``max_chars``.
    """
    labels = (
        labels.select("doc_id", "label").dropna().withColumn("draw", draw("doc_id"))
    )
    label_counts = dict(labels.groupBy("label").count().limit(MAX_LABELS + 1).collect())
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    row_quota, char_quota = (
        max(limit // max(len(label_counts), 1), 1) for limit in (max_rows, max_chars)
    )

    # Estimate each row's rank by draw within its label.
    approx_rank = F.col("draw") * _lookup_by_label(label_counts)
    candidates = labels.where(approx_rank <= 1.1 * row_quota + 20).distinct()
    candidates = candidates.orderBy(approx_rank).limit(
        2 * max_rows + 40 * len(label_counts)
    )
    texts = documents.select("doc_id", valid_utf8_text().alias("text")).where(
        F.col("text") != ""
    )
    sampled_df = stored(
        texts.join(F.broadcast(candidates), "doc_id")
        .repartition(documents.sparkSession.sparkContext.defaultParallelism, "doc_id")
        .groupBy("doc_id", "label", "draw")
        .agg(F.max("text").alias("text"))
    )

    draws = {}
    char_counts = dict.fromkeys(label_counts, 0)
    for label, draw_value, length in sorted(
        sampled_df.select("label", "draw", F.length("text")).collect()
    ):
        if (
            len(draws.setdefault(label, [])) < row_quota
            and char_counts[label] < char_quota
        ):
            draws[label].append(draw_value)
            char_counts[label] += length
    sample = LabelledSample(
        sampled_df, draws, {label: label_counts[label] for label in draws}
    )
    return sample._replace(rows=sample.first(row_quota))


def _lookup_by_label(mapping: dict) -> Column:
    map_args = [F.lit(x) for entry in mapping.items() for x in entry]
    return (
        F.try_element_at(F.create_map(*map_args), F.col("label"))
        if mapping
        else F.lit(0.0)
    )
