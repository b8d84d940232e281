"""Labelled feature rows from weekly panels.

A labelled row is ``iccid, features array<double>, label double``: the 49
panel measures in panel order, label 1.0 for the flagged cohort and 0.0 for
the normal one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simwatch.operators.panel import DESCRIPTORS, feature_columns
from simwatch.operators.sampling import holdout_side

FLAGGED_LABEL = 1.0
NORMAL_LABEL = 0.0


def features_of(panel: DataFrame) -> F.Column:
    return F.array(*[F.col(c).cast("double") for c in feature_columns()])


def labelled(panel: DataFrame, label: float) -> DataFrame:
    return panel.select("iccid", features_of(panel).alias("features"),
                        F.lit(float(label)).alias("label"))


def holdout_split(flagged: DataFrame, fraction: float = 0.4, seed: int = 4) -> DataFrame:
    """Flagged labelled rows with ``side`` 'train' or 'test', decided per card."""
    return flagged.withColumn("side", holdout_side("iccid", fraction, seed))


def labelled_from_csv(panel_text: DataFrame, label: float) -> DataFrame:
    """Labelled rows from a panel CSV read with every column as text.

    Descriptor columns are skipped; a row with any feature that is not an
    integer (surrounding spaces and a sign allowed) is dropped.
    """
    feats = [c for c in panel_text.columns if c not in DESCRIPTORS]
    ok = F.lit(True)
    for c in feats:
        ok = ok & F.coalesce(F.trim(F.col(c)).rlike(r"^[+-]?[0-9]+$"), F.lit(False))
    arr = F.array(*[F.trim(F.col(c)).cast("double") for c in feats])
    return panel_text.where(ok).select("iccid", arr.alias("features"), F.lit(float(label)).alias("label"))
