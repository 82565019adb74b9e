"""Jobs comparing logged predictions with human review answers.

Answers are validated (only the exact strings 0 and 1 count), reduced to
each line's latest answer and joined to the parsed log by line id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodscope.functions.timeutil import utc_date
from moodscope.operators.linear import load_linear_models, score_with_term_weights
from moodscope.operators.metrics import confusion_cells, confusion_counts, f1, with_rates
from moodscope.operators.reviews import agreement, valid_answers
from moodscope.operators.ranking import sums_before
from moodscope.operators.upsert import add_lines, merge_answers, read_annotated_lines
from moodscope.plans.feed_jobs import with_score_tokens
from moodscope.plans.log_jobs import attached_log, parsed_log
from moodscope.plans.rejects import keep_rejects, rejected_answers
from moodscope.sources.tables import load_table, scratch_path


def validate_review_answers(spark: SparkSession, root: str, rejected: str | None = None) -> DataFrame:
    """Reviews whose answer is exactly ``0`` or ``1``, typed as ``ours`` int.

    Other answers are kept in the folder ``rejected``.
    """
    reviews = load_table(spark, root, "reviews")
    keep_rejects(rejected_answers(reviews), rejected)
    good, _ = valid_answers(reviews)
    return good


def _reviewed_counts(spark: SparkSession, root: str) -> DataFrame:
    reviewed = attached_log(spark, root).where(F.col("ours").isNotNull())
    return confusion_counts(reviewed, label="ours", prediction="prediction", by=["sink"])


def review_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Human answer x logged prediction counts per sink, zero cells included."""
    return confusion_cells(_reviewed_counts(spark, root), by=["sink"])


def review_f1_by_class(spark: SparkSession, root: str) -> DataFrame:
    """F1 of classes 0 and 1 per sink, human answer as truth."""
    rated = with_rates(_reviewed_counts(spark, root))
    return rated.select(
        "sink",
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("label"), F.col("f1_0").alias("f1")),
                F.struct(F.lit(1).alias("label"), F.col("f1_1").alias("f1")),
            )
        ),
    )


def majority_baseline_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Model accuracy on reviewed rows next to always guessing the commoner answer."""
    c = _reviewed_counts(spark, root)
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    ones = F.col("fn") + F.col("tp")
    zeros = F.col("tn") + F.col("fp")
    return c.select(
        "sink",
        n.alias("n_reviewed"),
        ((F.col("tn") + F.col("tp")) / n).cast("double").alias("accuracy"),
        F.when(ones >= zeros, F.lit(1)).otherwise(F.lit(0)).alias("majority"),
        (F.greatest(ones, zeros) / n).cast("double").alias("majority_accuracy"),
    )


def compare_models_on_reviews(spark: SparkSession, root: str) -> DataFrame:
    """One row per sink: agreement, confusion counts and per-class F1."""
    attached = attached_log(spark, root)
    reviewed = F.col("ours").isNotNull()
    lab, pred = F.col("ours"), F.col("prediction")

    def cell(l: int, p: int):
        return F.count_if(reviewed & (lab == l) & (pred == float(p)))

    c = attached.groupBy("sink").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(reviewed).alias("n_reviewed"),
        cell(0, 0).alias("tn"), cell(0, 1).alias("fp"), cell(1, 0).alias("fn"), cell(1, 1).alias("tp"),
    )
    none = F.col("n_reviewed") == 0
    return c.select(
        "sink", "n", "n_reviewed", "tn", "fp", "fn", "tp",
        F.when(none, F.lit(None)).otherwise((F.col("tn") + F.col("tp")) / F.col("n_reviewed")).cast("double").alias("rate"),
        F.when(none, F.lit(None)).otherwise(f1("tn", "fn", "fp")).cast("double").alias("f1_0"),
        F.when(none, F.lit(None)).otherwise(f1("tp", "fp", "fn")).cast("double").alias("f1_1"),
    )


def agreement_with_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Per sink, how often the prediction matches the human, over reviewed rows."""
    return agreement(attached_log(spark, root)).select("sink", "n", "n_reviewed", "n_agree", "rate")


def upsert_review_answers(spark: SparkSession, root: str, table: str | None = None, rejected: str | None = None) -> DataFrame:
    """Merge answers into the annotated log table; replaying them changes nothing.

    ``table`` defaults to a fresh folder below the shared checkpoint folder; pass a fixed path to
    keep merging into the same table as new lines and answers arrive. Invalid
    answers and answers for unknown lines are kept in the folder ``rejected``.
    """
    table = table or scratch_path(spark, "annotated_table")
    log = parsed_log(spark, root)
    reviews = load_table(spark, root, "reviews")
    keep_rejects(rejected_answers(reviews, log), rejected)
    add_lines(spark, log, table)
    merge_answers(spark, reviews, table)
    return read_annotated_lines(spark, table)


def reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer: answers saved, valid ones, lines covered, first and last time."""
    r = load_table(spark, root, "reviews")
    valid = F.col("answer").isin("0", "1")
    line = F.when(valid, F.struct("part_file", "line_no"))
    return r.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("n_answers"),
        F.count_if(F.coalesce(valid, F.lit(False))).alias("n_valid"),
        F.count_distinct(line).alias("n_lines"),
        F.min("answered_at").alias("first_at"),
        F.max("answered_at").alias("last_at"),
    )


def reviewer_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose valid answers include both 0 and 1, for adjudication."""
    answers, _ = valid_answers(load_table(spark, root, "reviews"))
    distinct = answers.dropDuplicates(["part_file", "line_no", "reviewer", "answered_at", "ours"])
    per_line = distinct.groupBy("part_file", "line_no").agg(
        F.count_if(F.col("ours") == 0).alias("n_zero"),
        F.count_if(F.col("ours") == 1).alias("n_one"),
        F.count_distinct("reviewer").alias("n_reviewers"),
        F.max(F.struct("answered_at", "ours")).getField("ours").alias("latest"),
    )
    return per_line.where((F.col("n_zero") > 0) & (F.col("n_one") > 0))


def review_drift_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per sink and UTC day: human vs model positive share on reviewed rows.

    A growing gap means the model drifts away from what reviewers say.
    """
    reviewed = attached_log(spark, root).where(F.col("ours").isNotNull())
    agg = reviewed.groupBy("sink", utc_date("scored_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_reviewed"),
        F.avg((F.col("ours") == 1).cast("double")).alias("human_positive_share"),
        F.avg((F.col("prediction") == 1.0).cast("double")).alias("model_positive_share"),
    )
    return agg.withColumn("gap", F.col("model_positive_share") - F.col("human_positive_share"))


def review_kappa(spark: SparkSession, root: str) -> DataFrame:
    """Cohen's kappa between the model and the reviewers, per sink.

    Agreement alone flatters a model when one class dominates; kappa
    subtracts the agreement expected by chance from the two label mixes.
    kappa = (observed - expected) / (1 - expected), null when expected is 1.
    """
    c = _reviewed_counts(spark, root)
    n = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    observed = (F.col("tn") + F.col("tp")) / n
    expected = (
        (F.col("tp") + F.col("fn")) / n * ((F.col("tp") + F.col("fp")) / n)
        + (F.col("tn") + F.col("fp")) / n * ((F.col("tn") + F.col("fn")) / n)
    )
    return c.select(
        "sink",
        n.alias("n_reviewed"),
        observed.cast("double").alias("observed"),
        expected.cast("double").alias("expected"),
        F.when(expected == 1.0, F.lit(None)).otherwise((observed - expected) / (1.0 - expected))
        .cast("double").alias("kappa"),
    )



def review_coverage_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per logged batch, its rows and how many have a valid human answer."""
    agg = attached_log(spark, root).groupBy("sink", "scored_at").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("ours").alias("n_reviewed"))
    return agg.withColumn("share", (F.col("n_reviewed") / F.col("n_rows")).cast("double"))


def _reviewed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every reviewed log row with the tokens that the fixed models weigh."""
    return with_score_tokens(spark, root, attached_log(spark, root).where(F.col("ours").isNotNull()), "text")


def paired_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per human answer, on how many of the same posts both, one or neither fixed model is right.

    Each model's log holds different posts, so the logged predictions can't rank
    the models; here both score every reviewed post.
    """
    models = load_linear_models(load_table(spark, root, "term_weights"), ["svc", "logreg"])
    per_row = _reviewed_tokens(spark, root).select(
        "ours", *(((m.margin("_tokens") > 0) == (F.col("ours") == 1)).alias(m.name) for m in models))
    svc, logreg = F.col("svc"), F.col("logreg")
    counts = per_row.groupBy(F.col("ours").alias("label")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(svc & logreg).alias("n_both"), F.count_if(svc & ~logreg).alias("n_svc_only"),
        F.count_if(logreg & ~svc).alias("n_logreg_only"), F.count_if(~svc & ~logreg).alias("n_neither"))
    labels = spark.range(2).select(F.col("id").cast("int").alias("label"))
    return labels.join(counts, "label", "left").fillna(0)


def calibrate_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Per fixed model, the margin threshold that agrees best with the human answers.

    Tried are 0 (the present threshold), every margin that occurs, and one below all
    of them. Ties go to the threshold nearest 0, then to the larger.
    """
    agrees = (F.col("margin") > 0) == (F.col("ours") == 1)
    scored = score_with_term_weights(
        _reviewed_tokens(spark, root), "_tokens", load_table(spark, root, "term_weights"), keep=["ours"])
    per_margin = scored.groupBy("model", "margin").agg(
        F.count_if(F.col("ours") == 1).alias("ones"), F.count_if(F.col("ours") == 0).alias("zeros"),
        F.count_if(agrees).alias("at_zero"))
    option = lambda agree, at: F.struct(agree.alias("n_agree"), (-F.abs(at)).alias("nearness"), at.alias("threshold"))
    # With the threshold at a margin, rows up to it are taken for 0 and rows above it for 1.
    gain = F.col("zeros_before") + F.col("zeros") - F.col("ones_before") - F.col("ones")
    summed = sums_before(per_margin, ["model"], "margin", ["ones", "zeros"]).groupBy("model").agg(
        F.sum("ones").alias("ones"), F.sum(F.col("ones") + F.col("zeros")).alias("n"), F.sum("at_zero").alias("at_zero"),
        F.min("margin").alias("least"), F.max(option(gain, F.col("margin"))).alias("best"))
    best = F.greatest(
        option(F.col("at_zero"), F.lit(0.0)), option(F.col("ones"), F.col("least") - 1),
        option(F.col("ones") + F.col("best.n_agree"), F.col("best.threshold")))
    models = load_table(spark, root, "term_weights").select("model").distinct()
    return models.join(summed.withColumn("best", best), "model", "left").select(
        "model", "n", F.col("at_zero").alias("n_agree_at_zero"), "best.threshold", "best.n_agree").fillna(0)


# The named jobs of this module, each (spark, root) -> DataFrame.
JOBS = (
    "validate_review_answers",
    "review_confusion_matrix",
    "review_f1_by_class",
    "majority_baseline_accuracy",
    "compare_models_on_reviews",
    "agreement_with_reviewers",
    "upsert_review_answers",
    "reviewer_activity",
    "reviewer_disagreement",
    "review_drift_by_day",
    "review_kappa",
    "review_coverage_by_batch",
    "paired_model_comparison",
    "calibrate_thresholds",
)
