"""Feature engineering: binning, category indexes, assembly, chi-square selection, scaling.

Binning, indexing, assembly and selection are MLlib stages, which keep the
nominal metadata (number of categories) that tree learners read. Per-series
min-max scaling is plain column arithmetic joined to a per-key statistics table,
because MLlib's scaler has no per-key form.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer, StringIndexer, UnivariateFeatureSelector, VectorAssembler
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.profiling import value_frequencies

INF = float("inf")


def bucketizer(splits_by_col: Mapping[str, Sequence[float]], suffix: str = "_Bin") -> Bucketizer:
    """A multi-column bucketizer: left-closed bins numbered from 0, last bin closed.

    A null value gives a null bin; a value outside the edges, or NaN, fails the job.
    """
    cols = list(splits_by_col)
    return Bucketizer(
        splitsArray=[list(map(float, splits_by_col[c])) for c in cols],
        inputCols=cols,
        outputCols=[c + suffix for c in cols],
        handleInvalid="error",
    )


def bucketize(df: DataFrame, splits_by_col: Mapping[str, Sequence[float]], suffix: str = "_Bin") -> DataFrame:
    """Add ``<col>_Bin`` for each column."""
    return bucketizer(splits_by_col, suffix).transform(df)


def category_indexer(cols: Sequence[str], suffix: str = "_Index") -> StringIndexer:
    """Indexes by falling frequency, ties by value; null and unseen values get one extra index."""
    return StringIndexer(
        inputCols=list(cols),
        outputCols=[c + suffix for c in cols],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )


def category_index_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The index each value gets: ``(column_name, value, index, n)``.

    Same numbering as :func:`category_indexer`; the extra row with a null value
    carries the index of missing and unseen values and the count of nulls.
    """
    freq = value_frequencies(df, cols).select("column_name", F.col("value_text").alias("value"), "n")
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    indexed = freq.withColumn("index", (F.row_number().over(w) - 1).cast("double"))
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]).select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n")) for i, c in enumerate(cols)])
        )
    )
    distinct = indexed.groupBy("column_name").agg(F.count(F.lit(1)).cast("double").alias("index"))
    extra = nulls.join(distinct, "column_name", "left").select(
        "column_name",
        F.lit(None).cast("string").alias("value"),
        F.coalesce(F.col("index"), F.lit(0.0)).alias("index"),
        F.col("n").cast("long").alias("n"),
    )
    return indexed.select("column_name", "value", "index", "n").unionByName(extra)


def assembler(cols: Sequence[str], output: str = "features") -> VectorAssembler:
    """Packs the columns, in order, into one vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid="keep")


def chi_square_scores(df: DataFrame, features: str = "features", label: str = "label") -> DataFrame:
    """Pearson chi-square test of each feature against the label.

    ``(position, statistic, dof, p_value)``, one row per vector position.
    """
    r = ChiSquareTest.test(df, features, label, flatten=True)
    return r.select(
        F.col("featureIndex").cast("int").alias("position"),
        F.col("statistic").cast("double"),
        F.col("degreesOfFreedom").cast("int").alias("dof"),
        F.col("pValue").cast("double").alias("p_value"),
    )


def chi_square_selector(k: int, features: str = "features", label: str = "label", output: str = "selected"):
    """Keeps the ``k`` features with the lowest chi-square p-values, in their original order."""
    sel = UnivariateFeatureSelector(featuresCol=features, labelCol=label, outputCol=output, selectionMode="numTopFeatures")
    sel.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(k)
    return sel


def minmax_stats(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Per key: ``train_min``, ``train_max`` and ``n_train`` of ``col``."""
    return df.groupBy(*keys).agg(
        F.min(col).alias("train_min"), F.max(col).alias("train_max"), F.count(F.lit(1)).alias("n_train")
    )


def _span() -> F.Column:
    return F.when(F.col("train_max") == F.col("train_min"), F.lit(1.0)).otherwise(
        F.col("train_max") - F.col("train_min")
    )


def minmax_scale(df: DataFrame, stats: DataFrame, keys: Sequence[str], col: str, output: str) -> DataFrame:
    """``(x - min) / (max - min)`` with the key's statistics; a zero range divides by 1.

    No clipping. Rows of keys without statistics are dropped. The statistics
    table has one row per key; the adaptive planner broadcasts it when its
    measured size is small and falls back to a shuffle join otherwise.
    """
    j = df.join(stats.select(*keys, "train_min", "train_max"), list(keys))
    return j.withColumn(output, (F.col(col) - F.col("train_min")) / _span()).drop("train_min", "train_max")


def minmax_inverse(df: DataFrame, stats: DataFrame, keys: Sequence[str], col: str, output: str) -> DataFrame:
    """``x * (max - min) + min``, the inverse of :func:`minmax_scale`."""
    j = df.join(stats.select(*keys, "train_min", "train_max"), list(keys))
    return j.withColumn(output, F.col(col) * _span() + F.col("train_min")).drop("train_min", "train_max")
