"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory, and
processes the full output of the previous stage. All stages but the last preserve the input columns,
regardless of their names, and pass null values through. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tierforge.llm.corpus import read_dataset
from tierforge.llm.decontamination import drop_contaminated
from tierforge.llm.line_alignment import drop_repeated_lines
from tierforge.llm.quality import drop_low_quality
from tierforge.llm.queries import training_labels
from tierforge.llm.simhash import drop_near_duplicates
from tierforge.llm.tokenization import tokenize
from tierforge.llm.workspace import Workspace
from tierforge.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled subset of ``docs`` and drop low-quality rows.

    Each row is scored on its full text, with null treated as empty, so duplicates get the same
    result. Rows scoring exactly the threshold are kept. If there are no labels, all rows are kept.
    """
    return drop_low_quality(docs, training_labels(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove blocks of lines that also appear in a document with a smaller id.

    Documents made up entirely of such blocks are dropped, and ``n_chars`` is recomputed. Null or
    empty texts and rows with a null id are unchanged. Rows sharing an id are not compared with
    each other. Long texts are aligned without truncation.
    """
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest id (nulls last).

    Identical rows count as duplicates, and all texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark passage at any position. Null and empty texts are kept."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, token_ids, n_tokens and round_trip per row. Null text yields no tokens."""
    return tokenize(docs)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("tokenization", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in shared storage."""
    workspace = Workspace(spark)
    docs = read_dataset(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        docs = workspace.store(stage(spark, docs, sf_dir))
        workspace.release(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main() -> None:
    """Run the pipeline from the command line or via spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("inputs", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
