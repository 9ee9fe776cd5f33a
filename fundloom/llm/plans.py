"""Corpus pipelines over the ``documents``, ``labels`` and ``pages`` tables in a data directory.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.llm.documents import read_corpus_table, sanitise_text
from fundloom.llm.html_extraction import extract_main_text
from fundloom.llm.language_id import fit_language_model, identify_languages
from fundloom.llm.line_labelling import apply_quality_rules, fit_line_model
from fundloom.llm.minhash import Similarity
from fundloom.llm.near_duplicates import near_duplicate_groups
from fundloom.llm.ngram_scoring import score_documents
from fundloom.llm.packing import pack_pieces
from fundloom.llm.quality_grades import (
    GradeModel,
    fit_grade_model,
    grade_documents,
    ratings_from_labels,
)
from fundloom.llm.repeated_spans import (
    find_repeated_spans,
    text_outside_spans,
    with_kept_bytes,
)
from fundloom.llm.sentence_pieces import (
    decode_documents,
    encode_documents,
    load_piece_model,
)
from fundloom.llm.token_pieces import tokenize_and_chunk

PIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 4096


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "by_template",
    )


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word, symbol and repetition counts, content ratio and filter result per document."""
    docs = _texts(spark, data_dir)
    model = fit_line_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return apply_quality_rules(docs, model).drop("text", "boilerplate_lines")


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    model = load_piece_model(_tokenizer_path(tokenizer_dir, PIECE_MODEL_FILE))
    encoded = encode_documents(_texts(spark, data_dir), model, packed=True)
    return decode_documents(encoded.drop("text"), model).select(
        "doc_id",
        F.expr("octet_length(ids) DIV 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def predict_quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of a good grade and ``kept`` flag."""
    return grade_documents(
        _texts(spark, data_dir), train_grade_model(spark, data_dir)
    ).drop("text")


def find_near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using 4-word shingles at 80% similarity."""
    return near_duplicate_groups(
        _texts(spark, data_dir), Similarity(shingle_words=4, percent=80)
    )


def build_repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed by substring deduplication and a digest of the rest, per document.

    Repeats are matched on 400-byte windows. Fifty words are often shorter than that, so
    ``n_passage_bytes`` separately counts the bytes in repeated passages of 50 words or more.
    ``text`` has both kinds of repeat removed.
    """
    docs_with_spans = find_repeated_spans(
        _texts(spark, data_dir), window=400, passage_words=50
    )
    docs = with_kept_bytes(docs_with_spans)
    n_bytes = F.octet_length(sanitise_text()).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        F.expr("aggregate(passages, 0L, (n, p) -> n + p.stop - p.start)").alias(
            "n_passage_bytes"
        ),
        text_outside_spans(F.concat("spans", "passages")).alias("text"),
    )


def compute_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with a 20% holdout."""
    scores = score_documents(_texts(spark, data_dir), ~_in_fold(1, of=5))
    held_out = (~F.col("is_training")).alias("held_out")
    return scores.select(
        "doc_id", held_out, *scores.drop("doc_id", "is_training").columns
    )


def build_packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences and return each chunk's position and token checksum."""
    chunks = build_training_pieces(_texts(spark, data_dir), tokenizer_dir)
    return pack_pieces(chunks.drop("ids"), SEQUENCE_TOKENS)


def train_grade_model(spark: SparkSession, data_dir: str) -> GradeModel:
    """Fit a model on the ``labels`` table to grade documents as toxic, poor or good."""
    ratings = ratings_from_labels(read_corpus_table(spark, data_dir, "labels"))
    return fit_grade_model(_texts(spark, data_dir), ratings)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks that fit a training sequence, with token ids and their CRC-32."""
    tokenizer_path = _tokenizer_path(tokenizer_dir, PACKING_TOKENIZER_FILE)
    chunks = tokenize_and_chunk(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` (CRC-32 modulo ``of``); false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(tokenizer_dir, name)
