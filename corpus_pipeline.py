"""Filter, deduplicate, decontaminate and tokenize raw documents for language model training.

Each stage reads the output of the previous one. Results are written to Parquet and read back, so
losing an executor only requires recomputing part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ladlework.llm import jobs
from ladlework.llm.corpus import read_table
from ladlework.session import build_session
from ladlework.sources.files import Folder
from ladlework.sources.scratch import new_scratch_path, scratch_scope

STAGES = [
    ("quality", jobs.drop_low_quality),
    ("toxicity", jobs.drop_toxic),
    ("near_duplicates", jobs.drop_near_copies),
    ("decontamination", jobs.drop_contaminated),
    ("tokens", jobs.tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the tokenized documents.

    Each completed stage is published under its name in `output_dir`. Rerunning with the same
    directory resumes after the last completed stage, so use a new directory for new input.
    Without `output_dir`, the tables are temporary and last until the application exits.
    """
    output = Folder(spark, output_dir or new_scratch_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output.holds(name):
            with scratch_scope(spark):
                output.publish_table(name, stage(spark, docs, sf_dir))
        docs = output.read_table(name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder in which to keep each stage's table")
    args = parser.parse_args()
    tokenized_df = run(build_session("corpus pipeline"), args.input, args.output)
    tokenized_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
