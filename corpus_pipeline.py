"""From raw documents to training tokens: filter, clean, deduplicate, decontaminate and encode.

Usage: spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ballspark.llm import stages
from ballspark.session import build_session

STAGES = [
    ("quality_classifier", stages.drop_low_quality),
    ("line_dedup", stages.drop_common_lines),
    ("simhash_near_dedup", stages.drop_near_copies),
    ("benchmark_decontamination", stages.drop_benchmark_overlaps),
    ("sentencepiece_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Return the token IDs of the documents in ``sf_dir`` that pass every stage. See ``stages.run_stages``."""
    return stages.run_stages(spark, sf_dir, STAGES, output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_folder",
        help="holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="gets one table per stage; a run that broke off is continued"
    )
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_folder, arguments.output)
