"""Saving and loading fitted models.

A saved model is a whole ``PipelineModel``: text tokenization, hashed term
counts, IDF weights and the classifier, built from Spark's own stages only,
so it loads anywhere without custom classes and can score raw cleaned text.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save ``model``; an existing path is refused unless ``overwrite`` is set."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
