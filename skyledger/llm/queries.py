"""Corpus queries with production settings. Each takes a Spark session and a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.jaccard import JaccardJoin
from skyledger.llm.language_model import score_documents, train_language_model
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.line_dedup import remove_repeated_runs
from skyledger.llm.mixing import WILDCARD, MixtureSpec, mix_documents
from skyledger.llm.packing import tokenize_and_split, pack_pieces
from skyledger.llm.quality import score_quality, train_quality_model
from skyledger.llm.token_store import TokenStore
from skyledger.llm.tokens import vocabulary_path
from skyledger.llm.vector_search import VectorIndex, quantize_embedding
from skyledger.llm.warc import WarcArchive
from skyledger.session import create_scratch_dir

SEQUENCE_TOKENS = 4096
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
STORE_VOCABULARY = "byte_bpe_50k.json"
STORE_END_ID = 2
VECTOR_SCALE = 1024
QUERY_EVERY = 100
NEIGHBOURS = 10

# Sources by domain. Unlisted sources fall into the "unknown" domain.
DOMAINS = {
    "web": [f"src{i}" for i in range(0, 10)],
    "books": [f"src{i}" for i in range(10, 14)],
    "news": [f"src{i}" for i in range(14, 18)],
    "forums": [f"src{i}" for i in range(18, 20)],
}
TRAINING_MIXTURE = MixtureSpec(
    weights={
        **{
            (domain,): weight
            for domain, weight in {"web": 9, "books": 5, "news": 4, "forums": 2}.items()
        },
        **{
            (WILDCARD, lang): weight
            for lang, weight in {"en": 8, "de": 4, "fr": 4, "es": 4}.items()
        },
    },
    corpus_share=0.9,
    max_epochs=2,
)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def _read_texts(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "documents").select("doc_id", "text")


def with_domain(docs: DataFrame) -> DataFrame:
    """Add a `domain` column derived from each document's source."""
    domain_cases = [
        F.when(F.col("source").isin(sources), domain)
        for domain, sources in DOMAINS.items()
    ]
    return docs.withColumn("domain", F.coalesce(*domain_cases))


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split them into pieces that fit a training sequence, each with an `ids_crc32` checksum."""
    pieces = tokenize_and_split(
        docs,
        vocabulary_path(PACKING_VOCABULARY),
        capacity=SEQUENCE_TOKENS,
        end_id=PACKING_END_ID,
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def line_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, and return each document with its removed runs."""
    return remove_repeated_runs(_read_texts(spark, location))


def best_fit_packing(spark: SparkSession, location: str) -> DataFrame:
    """Bin-pack document pieces into 4096-token sequences and return each piece's sequence and offset."""
    return pack_pieces(
        build_training_pieces(_read_texts(spark, location)).drop("token_ids"),
        capacity=SEQUENCE_TOKENS,
    )


def quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Train a classifier on the labelled documents and return every document's quality metrics and `kept` flag."""
    docs = _read_texts(spark, location)
    return score_quality(
        docs, train_quality_model(docs, read_table(spark, location, "labels"))
    ).drop("text")


def jaccard_components(spark: SparkSession, location: str) -> DataFrame:
    """Group near-duplicates into connected components, linked by Jaccard similarity >= 0.9 over three-word shingles."""
    return JaccardJoin(
        _read_texts(spark, location), shingle_words=3, min_percent=90
    ).components()


def warc_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Write pages to a WARC archive and read them back, with the size and SHA-1 of each payload."""
    archive = WarcArchive.write(
        read_table(spark, location, "pages"), create_scratch_dir(spark, "warc")
    )
    return archive.pages().select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """Sample the training mixture over domains, languages and sources, with one row per document occurrence."""
    mixture = mix_documents(
        with_domain(read_table(spark, location, "documents")), TRAINING_MIXTURE
    )
    return mixture.select(
        "doc_id", *TRAINING_MIXTURE.levels, "n_tokens", "epoch", "epoch_order"
    )


def pseudo_likelihood(spark: SparkSession, location: str) -> DataFrame:
    """Train a windowed masked language model on the corpus and return each document's pseudo-log-likelihood."""
    docs = _read_texts(spark, location)
    return score_documents(docs, train_language_model(docs)).drop("text")


def token_shards(spark: SparkSession, location: str) -> DataFrame:
    """Write documents to token shards and read them back, with each one's corpus offset and token id checksum."""
    store_dir = create_scratch_dir(spark, "tokens")
    tokenizer_path = vocabulary_path(STORE_VOCABULARY)
    store = TokenStore.write(
        _read_texts(spark, location), store_dir, tokenizer_path, end_id=STORE_END_ID
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def license_scan(spark: SparkSession, location: str) -> DataFrame:
    """Return every document with the licences whose text or notice it contains."""
    return scan_licenses(_read_texts(spark, location)).drop("text")


def exact_top_k(spark: SparkSession, location: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding by integer inner product, excluding itself."""
    vector = quantize_embedding(F.col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = read_table(spark, location, "embeddings").select("vec_id", vector)
    index = VectorIndex.write(vectors, create_scratch_dir(spark, "vectors"))
    return index.search(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS, skip_own=True
    )
