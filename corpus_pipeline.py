"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUT

``TABLES`` contains ``documents.parquet`` and ``labels.parquet``, used to train the two filters.
Each stage consumes the previous stage's output. The first four preserve their input columns,
regardless of name, and the last returns document chunks. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.llm import plans
from fundloom.llm.documents import read_corpus_table
from fundloom.llm.language_id import fit_language_model, identify_languages
from fundloom.llm.near_duplicates import drop_near_duplicates
from fundloom.llm.packing import assemble_sequences, pack_pieces
from fundloom.llm.quality_grades import grade_documents
from fundloom.llm.repeated_spans import remove_repeated_passages
from fundloom.llm.staging import Workspace, stage
from fundloom.session import build_session

MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a low language ID score.

    The existing ``lang`` value is neither used for prediction nor modified. Rows are not deduplicated.
    """
    model = fit_language_model(read_corpus_table(spark, sf_dir, "documents"))
    predictions = identify_languages(_select_text_and_row(docs), model)
    return predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents more likely to be toxic or low quality than good; keep all if there are no labels.

    Null text is scored as an empty string. Duplicate rows get the same prediction.
    """
    predictions = grade_documents(
        _select_text_and_row(docs), plans.train_grade_model(spark, sf_dir)
    )
    return predictions.filter("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80 percent of their five-word shingles, keeping the lowest doc_id.

    Duplicate rows are kept once. Texts that are null or have no words are not clustered and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages of 50 words or 400 bytes, and recompute n_chars.

    Documents with no remaining content are dropped. Null text is kept, with a null n_chars.
    """
    return remove_repeated_passages(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a training sequence.

    Each input row is a separate document. Null or empty text yields a chunk with only the end token.
    """
    return pack_pieces(plans.build_training_pieces(docs), plans.SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    *cleaning_stages, (_, last_stage) = PIPELINE_STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, transform in cleaning_stages:
            docs = workspace.stage(transform(spark, docs, sf_dir))
        return stage(last_stage(spark, docs, sf_dir))


def _select_text_and_row(docs: DataFrame) -> DataFrame:
    """Select the text and the full row as a struct, so predictions cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("row"))


def main() -> None:
    """Write one row per training sequence to a new directory."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.out)


if __name__ == "__main__":
    main()
