"""From raw documents to training data, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the
one before it kept.  ``run`` writes every stage's result to the session's work
folder and reads it again, so a failed stage restarts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.llm import stages
from canvass.llm.common import read_documents
from canvass.session import write_stage

STAGES = [
    ("keep good quality", stages.keep_good_quality),
    ("drop exact duplicates", stages.drop_exact_duplicates),
    ("drop near duplicates", stages.drop_near_duplicates),
    ("mix sources", stages.mix),
    ("encode as pieces", stages.encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = write_stage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
