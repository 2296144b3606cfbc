"""Jobs over the stored corpus tables, each a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.collocations import collocations
from cohortlens.llm.decontamination import with_leaks
from cohortlens.llm.expressions import text_of, words_of
from cohortlens.llm.language import learn_languages, with_language
from cohortlens.llm.line_cleaning import clean_lines
from cohortlens.llm.mixing import mix_sources
from cohortlens.llm.pieces import with_pieces
from cohortlens.llm.scratch import scratch_dir
from cohortlens.llm.secrets import find_secrets, listed
from cohortlens.llm.simhash import near_duplicate_groups
from cohortlens.llm.token_prefixes import with_token_prefixes
from cohortlens.llm.toxicity import learn_toxicity, with_toxicity
from cohortlens.llm.warc import read_archives, write_archives
from cohortlens.llm.whitening import fit_whitening, on_grid, with_whitened
from cohortlens.sources.storage import cut_lineage
from cohortlens.sources.tables import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and the keep decision of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return clean_lines(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its score and overlap."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets of every document, counted by kind and listed with their positions.

    With the path of an earlier run's ledger, only texts and rules that it lacks are scanned.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs.select("doc_id", "text"), ledger or scratch_dir(spark, "secret_ledger"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    spans = listed(F.col("secrets"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(spans, 256).alias("base_sha256"),
        spans.alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix to the sources' target sizes takes from every document."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", F.size(words_of(text_of("text"))).cast("long").alias("size")
    )
    return mix_sources(cut_lineage(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None, limit: int = 1024) -> DataFrame:
    """Token count of every document, and whether it is over a context limit.

    The vocabulary is a tokenizer's JSON file, by default the byte-level one in TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        docs = with_token_prefixes(read_table(spark, data_dir, "documents").select("doc_id", "text"), file.read())
    n_tokens = F.col("tokens.n_tokens")
    return docs.select(
        "doc_id",
        F.octet_length(text_of("text")).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
        (n_tokens > limit).alias("over_limit"),
    )


def _fold(n: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of learning."""
    docs = read_table(spark, data_dir, "documents")
    trees = learn_languages(docs.where(_fold(4) != 2))
    held_out = F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out")
    return with_language(docs.select("doc_id", "text"), trees).select("doc_id", held_out, "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    machine = learn_toxicity(docs, read_table(spark, data_dir, "labels").where(_fold(5) != 0))
    held_out = F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out")
    return with_toxicity(docs, machine).select(
        "doc_id", held_out, F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records that reading the archives back finds."""
    path = write_archives(read_table(spark, data_dir, "pages"), scratch_dir(spark, "page_archives"))
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_pieces(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Piece count and digests of every document's encoding and of the text it decodes to.

    ``widest_piece`` is the number of text bytes that the document's widest piece stands for. The
    vocabulary is a SentencePiece model file, by default the one in TOKENIZER_DIR.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return with_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), model, decode=True).select(
        "doc_id",
        (F.octet_length("pieces.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("pieces.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("pieces.decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.col("pieces.widest").alias("widest_piece"),
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two to four words in each language's documents."""
    return collocations(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the leading whitened components, one row per component."""
    vectors = on_grid(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding").select("vec_id", "x")
    fitted = fit_whitening(vectors)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return spark.createDataFrame([], columns)
    explained = F.array(*[F.nanvl(F.lit(float(share)), F.lit(None)) for share in fitted.explained])
    whitened = with_whitened(vectors, fitted).select("vec_id", "whitened.deviation", F.posexplode("whitened.components"))
    return whitened.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(explained, F.col("pos")).alias("explained"),
        F.lit(fitted.identity_error).cast("double").alias("identity_error"),
    )
