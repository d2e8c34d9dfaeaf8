"""Quality classifier: hashed word n-grams, with case and punctuation, and repeated words as features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadair.llm.linear_text import LinearTextModel, TextFeatures, TrainingPlan, scored, train

FEATURES = TextFeatures(lower=False, symbols="apart", gaps=(1, 2), echoes=True)
PLAN = TrainingPlan(alpha=0.3, l1=2.0, epochs=2)
THRESHOLD = 0.3


def train_quality(docs: DataFrame, labels: DataFrame, plan: TrainingPlan = PLAN, **names: str) -> LinearTextModel:
    """Learn ``labels.quality`` (1 good, 0 bad) from the texts of the labelled documents."""
    return train(docs, labels, "quality", FEATURES, plan, **names)


def keep_good(docs: DataFrame, model: LinearTextModel, threshold: float = THRESHOLD, text: str = "text") -> DataFrame:
    """The documents whose whole text scores at least ``threshold``, with their columns as they are."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return scored(docs, model, {"row": row}, text).where(F.col("score") >= threshold).select("row.*")
