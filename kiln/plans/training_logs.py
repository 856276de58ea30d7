"""Training log jobs: per-epoch histories, best and early-stopping epochs, audits.

A run that crashed and resumed from a checkpoint logs some batches again with a
later ``logged_at``; the latest row per (run_id, epoch, phase, step) is current,
and rows repeated in every column are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.operators.dedup import latest_rows
from kiln.operators.metrics import best_epoch as best_epoch_op
from kiln.operators.metrics import early_stop_epoch as early_stop_op
from kiln.operators.metrics import epoch_history as epoch_history_op
from kiln.plans import _sql
from kiln.sources.tables import read_batch_losses
from kiln.storage import new_output_dir

BATCH_KEY = ["run_id", "epoch", "phase", "step"]
PATIENCE = 15


def current_log(spark: SparkSession, base: str) -> DataFrame:
    """One current row per logged batch."""
    return latest_rows(read_batch_losses(spark, base), BATCH_KEY, "logged_at")


def history(spark: SparkSession, base: str) -> DataFrame:
    """Per-epoch history of every run."""
    return epoch_history_op(current_log(spark, base))


def epoch_history(spark: SparkSession, base: str) -> DataFrame:
    """Per-epoch training loss, validation loss and accuracy; written for loss curves."""
    out = new_output_dir(spark, "epoch_history") + "/history"
    history(spark, base).write.parquet(out)
    return spark.read.parquet(out)


def best_epoch(spark: SparkSession, base: str) -> DataFrame:
    """Each run's epoch with the lowest validation loss."""
    return best_epoch_op(history(spark, base))


def early_stop_epoch(spark: SparkSession, base: str) -> DataFrame:
    """Each run's early-stopping epoch with patience 15 and its best epoch then."""
    return early_stop_op(history(spark, base), PATIENCE)


def best_run_per_preset(spark: SparkSession, base: str) -> DataFrame:
    """Per preset, the run with the lowest best validation loss (lowest run_id on ties)."""
    best = best_epoch_op(history(spark, base))
    return best.groupBy("preset").agg(
        F.min(F.struct("best_val_loss", "run_id", "best_epoch")).alias("_b"),
        F.count(F.lit(1)).alias("n_runs"),
    ).select(
        "preset",
        F.col("_b.run_id").alias("run_id"),
        F.col("_b.best_epoch").alias("best_epoch"),
        F.col("_b.best_val_loss").alias("best_val_loss"),
        "n_runs",
    )


def training_log_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per run: stored rows, copies, superseded batches, whether it resumed, epochs and last log time."""
    log = read_batch_losses(spark, base)
    stored = log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.first("preset").alias("preset"),
        F.countDistinct("epoch").cast("int").alias("n_epochs"),
        F.max("logged_at").alias("last_logged_at"),
    )
    distinct = log.dropDuplicates()
    latest = F.max("logged_at").over(Window.partitionBy(*BATCH_KEY))
    flagged = distinct.withColumn("_superseded", F.col("logged_at") < latest)
    per_run = flagged.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_distinct"), F.count_if("_superseded").alias("n_superseded")
    )
    return stored.join(per_run, "run_id").select(
        "run_id",
        "preset",
        "n_rows",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_copies"),
        F.col("n_superseded").cast("long").alias("n_superseded"),
        (F.col("n_superseded") > 0).alias("resumed"),
        "n_epochs",
        "last_logged_at",
    )


# ---------------------------------------------------------------- reference SQL

_HISTORY = """
hist AS (
  SELECT run_id, any_value(preset) AS preset, epoch,
    CASE WHEN any_value(preset) IN ('image_a', 'image_b', 'image_c')
         THEN avg(loss) FILTER (WHERE phase = 'train')
         ELSE sum(loss * batch_rows) FILTER (WHERE phase = 'train') / sum(batch_rows) FILTER (WHERE phase = 'train') END AS train_loss,
    sum(loss * batch_rows) FILTER (WHERE phase = 'val') / sum(batch_rows) FILTER (WHERE phase = 'val') AS val_loss,
    CASE WHEN any_value(preset) IN ('image_a', 'image_b', 'image_c') AND sum(batch_rows) FILTER (WHERE phase = 'val') > 0
         THEN sum(correct) FILTER (WHERE phase = 'val') / sum(batch_rows) FILTER (WHERE phase = 'val') END AS val_accuracy,
    coalesce(sum(batch_rows) FILTER (WHERE phase = 'train'), 0)::BIGINT AS train_rows,
    coalesce(sum(batch_rows) FILTER (WHERE phase = 'val'), 0)::BIGINT AS val_rows
  FROM current_log GROUP BY run_id, epoch
),
best AS (
  SELECT run_id, any_value(preset) AS preset, arg_min(epoch, (val_loss, epoch))::INTEGER AS best_epoch,
         min(val_loss) AS best_val_loss,
         (SELECT count(*) FROM hist h2 WHERE h2.run_id = hist.run_id)::INTEGER AS n_epochs
  FROM hist WHERE val_loss IS NOT NULL GROUP BY run_id
)"""

EPOCH_HISTORY_SQL = _sql.with_(_sql.CURRENT_LOG, _HISTORY) + "SELECT * FROM hist"

BEST_EPOCH_SQL = _sql.with_(_sql.CURRENT_LOG, _HISTORY) + "SELECT * FROM best"

BEST_RUN_PER_PRESET_SQL = (
    _sql.with_(_sql.CURRENT_LOG, _HISTORY)
    + """SELECT preset, arg_min(run_id, (best_val_loss, run_id)) AS run_id,
       arg_min(best_epoch, (best_val_loss, run_id)) AS best_epoch, min(best_val_loss) AS best_val_loss,
       count(*) AS n_runs FROM best GROUP BY preset"""
)

EARLY_STOP_EPOCH_SQL = (
    _sql.with_(_sql.CURRENT_LOG, _HISTORY)
    + """, marked AS (
  SELECT *, coalesce(val_loss < min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improves
  FROM hist WHERE val_loss IS NOT NULL
), lasts AS (
  SELECT *, max(CASE WHEN improves THEN epoch END) OVER (PARTITION BY run_id ORDER BY epoch
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_best
  FROM marked
)
SELECT run_id, any_value(preset) AS preset,
       min(epoch) FILTER (WHERE epoch - last_best >= 15)::INTEGER AS stop_epoch,
       coalesce(arg_min(last_best, epoch) FILTER (WHERE epoch - last_best >= 15),
                max(epoch) FILTER (WHERE improves))::INTEGER AS best_epoch
FROM lasts GROUP BY run_id"""
)

TRAINING_LOG_AUDIT_SQL = """
WITH d AS (
  SELECT *, logged_at < max(logged_at) OVER (PARTITION BY run_id, epoch, phase, step) AS superseded
  FROM (SELECT DISTINCT * FROM batch_losses)
),
per_run AS (SELECT run_id, count(*) AS n_distinct, count(*) FILTER (WHERE superseded) AS n_superseded FROM d GROUP BY run_id)
SELECT s.run_id, s.preset, s.n_rows, s.n_rows - p.n_distinct AS n_copies, p.n_superseded,
       p.n_superseded > 0 AS resumed, s.n_epochs, s.last_logged_at
FROM (SELECT run_id, any_value(preset) AS preset, count(*) AS n_rows, count(DISTINCT epoch)::INTEGER AS n_epochs,
             max(logged_at) AS last_logged_at FROM batch_losses GROUP BY run_id) s
JOIN per_run p USING (run_id)"""
