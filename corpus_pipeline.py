"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py SOURCE OUTPUT [--work-folder FOLDER]

Each stage consumes the output of the previous one. All stages except the last only filter rows
and preserve any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermill.files import MarkerFileSet
from ordermill.llm.decontamination import drop_contaminated, find_benchmark_matches
from ordermill.llm.jobs import build_packing_manifest, read_table
from ordermill.llm.language import fit_languages
from ordermill.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from ordermill.llm.toxicity import fit_toxicity
from ordermill.scratch import new_scratch_path
from ordermill.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity score below 0.5, using a model trained on the `labels` table.

    Null text is scored as empty, and duplicate rows are kept or dropped together. If there are no
    labels, all rows are kept.
    """
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score("text") < 0.5)


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose text is unambiguously in one of the languages in the `lang` column.

    Text that is null, has no letters or ties between two languages is dropped. A row's own `lang`
    may be null; if the whole column is null, there is no training data and all rows are kept.
    """
    model = fit_languages(docs)
    return docs.where(~model.predict("text")["ambiguous"]) if model.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates.

    Rows with the same id count as duplicates. Null or empty text never matches other text.
    """
    return drop_near_duplicates(
        docs, group_near_duplicates(docs, shingle_words=5, threshold=0.8)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table.

    Null or empty text never matches, and rows with the same id are kept or dropped together.
    """
    return drop_contaminated(
        docs, find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into sequences. Treat null text as empty."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output as Parquet.

    Pass the `work_folder` of an interrupted run on the same tables to resume after its last
    completed stage.
    """
    work_folder = work_folder or new_scratch_path(spark)
    completion_markers = MarkerFileSet(spark, f"{work_folder}/finished")
    completed_attempts = dict(entry.split("/") for entry in completion_markers.names())
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempt = f"{name}/{completed_attempts.get(name) or uuid.uuid4().hex}"
        if name not in completed_attempts:
            stage(spark, docs, sf_dir).write.parquet(f"{work_folder}/{attempt}")
            completion_markers.record(attempt)
        docs = spark.read.parquet(f"{work_folder}/{attempt}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the packed pieces")
    parser.add_argument(
        "--work-folder", help="keep each stage's result here, to resume from it"
    )
    args = parser.parse_args()
    run(build_session(), args.source, args.work_folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
