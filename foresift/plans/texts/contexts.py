"""Retrieve the most relevant documents for each question as context for a reader or a language model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foresift.operators.retrieval import assemble_contexts, retrieve
from foresift.plans.job import Job, output
from foresift.sources.tables import DOCUMENTS, QUESTIONS


@dataclass
class Contexts(Job):
    """Retrieve the top ``passages`` documents per question, without chunking or vocabulary pruning."""

    inputs = (DOCUMENTS, QUESTIONS)
    documents: DataFrame
    questions: DataFrame
    passages: int = 3

    @output
    def hits(self) -> DataFrame:
        """Top documents for each question, with their rank and cosine similarity."""
        return retrieve(self.documents, self.questions, self.passages)

    @output
    def contexts(self) -> DataFrame:
        """Each question's retrieved documents, concatenated in rank order and separated by blank lines."""
        return assemble_contexts(self.hits, self.documents)


def context_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top three documents for each question by TF-IDF cosine similarity."""
    return Contexts.load(spark, data_dir).hits


def question_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each question's top three documents into one context."""
    return Contexts.load(spark, data_dir).contexts
