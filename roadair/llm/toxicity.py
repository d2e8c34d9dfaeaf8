"""Toxicity classifier: hashed word n-grams, skip-grams and word stems, regardless of case and punctuation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadair.llm.linear_text import LinearTextModel, TextFeatures, TrainingPlan, train

FEATURES = TextFeatures(lower=True, symbols="gap", gaps=(1, 2), stems=(4, 5, 6, 7))
PLAN = TrainingPlan(alpha=0.2, l1=8.0, epochs=4)
THRESHOLD = 0.3


def train_toxicity(docs: DataFrame, labels: DataFrame, plan: TrainingPlan = PLAN, **names: str) -> LinearTextModel:
    """Learn ``labels.toxic`` (1 toxic, 0 not) from the texts of the labelled documents."""
    return train(docs, labels, "toxic", FEATURES, plan, **names)
