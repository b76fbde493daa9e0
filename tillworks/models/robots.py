"""Robot detection: score sessions by how far they exceed a baseline of normal browsing.

Few sessions are labelled, so the model is unsupervised: it estimates each signal's median and
spread across sessions on a log scale. Quantiles keep the baseline robust to the robots themselves,
and each session has equal weight regardless of its request count. Scoring is one-sided, so low
activity is never flagged. To avoid flagging shared devices, totals are averaged over a session's
visits, which are delimited by logouts.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.requests import is_attack_probe
from tillworks.functions.text import email_key
from tillworks.functions.times import time_bucket_index
from tillworks.operators.forms import is_op
from tillworks.operators.joins import union_by_name

SIGNALS = (
    "requests",
    "peak_per_minute",
    "active_hours",
    "probes",
    "retries",
    "emails_tried",
)

# Conclusive staff review labels, mapped to whether they indicate a robot.
IS_ROBOT_BY_LABEL = {"crawler": True, "guesser": True, "person": False, "shared": False}

# A session with this robust z-score in any signal scores 0.5 and is classified as a robot.
ROBOT_ANOMALY_THRESHOLD = 4.0
# Lower bound on the spread, so one stray event in a near-constant signal does not flag a session.
_MIN_SPREAD = 0.5
# The spread is this quantile minus the median: one standard deviation of a normal distribution.
_SPREAD_QUANTILE = 0.8413

# Maps each signal to the (median, spread) of its log-transformed values.
Baselines = dict[str, tuple[float, float]]


def compute_session_signals(
    requests: DataFrame, account_events: DataFrame
) -> DataFrame:
    """Compute every signal for each session that appears in either log.

    ``retries`` is the average number of sign-ins per visit beyond the first.
    """
    is_signin = is_op("signin")
    logs = union_by_name(
        requests.select("session_id", "seq", "ts", is_attack_probe().alias("probe")),
        account_events.select("session_id", "seq", "ts", "op"),
    ).distinct()
    minute, hour = (time_bucket_index("ts", timedelta(minutes=n)) for n in (1, 60))
    sums = [
        F.sum(name).alias(name) for name in ("requests", "probes", "signins", "logouts")
    ]
    activity = (
        logs.groupBy("session_id", hour.alias("hour"), minute)
        .agg(
            F.count("*").alias("requests"),
            F.count_if("probe").alias("probes"),
            F.count_if(is_signin).alias("signins"),
            F.count_if(is_op("logout")).alias("logouts"),
        )
        .groupBy("session_id")
        .agg(
            *sums,
            F.max("requests").alias("peak_per_minute"),
            F.count_distinct("hour").alias("active_hours"),
        )
    )
    email_counts = (
        account_events.where(is_signin)
        .groupBy("session_id")
        .agg(F.count_distinct(email_key()).alias("emails_tried"))
    )
    joined = activity.join(email_counts, "session_id", "left").fillna(0, "emails_tried")
    num_visits = F.col("logouts") + 1
    per_visit = {
        name: F.col(name) / num_visits
        for name in ("requests", "active_hours", "emails_tried")
    }
    per_visit["retries"] = F.greatest(F.col("signins") / num_visits - 1, F.lit(0.0))
    return joined.withColumns(per_visit).select("session_id", *SIGNALS)


def fit_baselines(signals: DataFrame) -> Baselines:
    """Estimate the median and spread of each log-transformed signal."""
    quantile_exprs = (
        F.percentile_approx(F.log1p(name), [0.5, _SPREAD_QUANTILE]) for name in SIGNALS
    )
    baselines = {}
    for name, quantiles in zip(SIGNALS, signals.agg(*quantile_exprs).first()):
        median, upper = quantiles or (0.0, 0.0)
        baselines[name] = (median, max(upper - median, _MIN_SPREAD))
    return baselines


def score_sessions(signals: DataFrame, baselines: Baselines) -> DataFrame:
    """Add a ``robot_score`` from 0 to 1, an ``is_robot`` flag and, for robots, ``main_signal``."""

    def score_signal(name: str) -> Column:
        median, spread = baselines[name]
        z_score = F.greatest((F.log1p(name) - median) / spread, F.lit(0.0))
        return F.struct(z_score.alias("excess"), F.lit(name).alias("name"))

    # The signals are correlated for highly active shoppers, so use the maximum, not the sum.
    strongest = F.greatest(*map(score_signal, SIGNALS))
    is_robot = strongest["excess"] >= ROBOT_ANOMALY_THRESHOLD
    return signals.withColumns(
        {
            "robot_score": strongest["excess"]
            / (strongest["excess"] + ROBOT_ANOMALY_THRESHOLD),
            "is_robot": is_robot,
            "main_signal": F.when(is_robot, strongest["name"]),
        }
    )


def agreement(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return scored and flagged session counts and the model's accuracy per conclusive label."""
    is_labelled_robot = F.col("verdict").isin(
        [label for label, is_robot in IS_ROBOT_BY_LABEL.items() if is_robot]
    )
    return (
        scores.join(
            reviews.where(F.col("verdict").isin(*IS_ROBOT_BY_LABEL)), "session_id"
        )
        .groupBy("verdict")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("is_robot").alias("flagged"),
            F.avg((F.col("is_robot") == is_labelled_robot).cast("int")).alias(
                "agreement"
            ),
        )
    )
