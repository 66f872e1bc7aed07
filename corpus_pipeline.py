"""The corpus pipeline: raw documents in, a training mix out."""

from hopwatch.llm.pipeline import STAGES, run

__all__ = ["STAGES", "run"]
