"""Named queries that run the corpus operators on a directory of tables with production settings.

Each query takes ``(spark, data_dir)`` and returns its operator's full result, with large outputs replaced by digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
)

from scorebook.llm import corpus, mixing, quality_rules, sharding, simhash, site_quality
from scorebook.llm.collocations import find_collocations, top_collocations
from scorebook.llm.embedding_dedup import find_similar_vectors
from scorebook.llm.exact_dedup import find_exact_duplicates
from scorebook.llm.repeated_passages import remove_repeated_passages
from scorebook.llm.sentence_pieces import encode_documents
from scorebook.llm.token_files import read_token_documents, write_token_files
from scorebook.llm.toxicity import train_toxicity
from scorebook.session import new_scratch_path
from scorebook.sources.tables import read_table

SOURCE_WEIGHTS = mixing.cycling_weights((5, 2, 1))
N_SHARDS = 8
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 1
PHRASES_PER_LANGUAGE = 2000

# DuckDB reference query for :func:`exact_duplicates`. The tests compare the two results.
EXACT_DUPLICATES_SQL = r"""
    SELECT doc_id, first(doc_id) OVER ranked AS keep_id, count(*) OVER equal AS group_size,
           doc_id = keep_id AS kept, text_sha256
    FROM (SELECT doc_id, length(coalesce(text, '')) AS code_points,
                 sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
          FROM documents)
    WINDOW equal AS (PARTITION BY text_sha256), ranked AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id)
"""

# DuckDB reference query for :func:`leading_collocations`.
TOP_COLLOCATIONS_SQL = r"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
        FROM documents
    ), counts AS (
        SELECT lang, phrase, count(*) AS f, string_split(phrase, ' ') AS words
        FROM (SELECT lang, unnest([array_to_string(words[at_word:at_word + size - 1], ' ')
                                   FOR at_word IN range(1, len(words) - size + 2)]) AS phrase
              FROM pieces, range(1, 4) sizes(size))
        GROUP BY lang, phrase
    ), cuts AS (
        SELECT whole.lang, whole.phrase, whole.f AS a, k, head.phrase AS head, tail.phrase AS tail,
               head.f AS l, tail.f AS r, (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
        FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts WHERE f >= 10) whole
        JOIN counts head ON head.lang = whole.lang AND head.phrase = array_to_string(whole.words[:k], ' ')
        JOIN counts tail ON tail.lang = whole.lang AND tail.phrase = array_to_string(whole.words[k + 1:], ' ')
    ), kept AS (
        SELECT * FROM cuts
        ANTI JOIN (SELECT lang, unnest([head, tail]) AS part, a FROM cuts) longer
            ON longer.lang = cuts.lang AND longer.part = cuts.phrase AND 100 * longer.a >= 50 * cuts.a
        QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
    )
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
           phrase, a, l, r, n, score
    FROM kept JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
    QUALIFY rank <= 2000
"""

# As in a browser, an unclosed script, style or comment extends to the end of the input. For any other unclosed
# element, only the tag is stripped.
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
    r"|<(head|nav|footer)\b(?:[^<]++|<(?!/?\2\b))*+</\2\s*>|<[^<>]*+>|&#?\w++;"
)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def extract_page_text(html: Column) -> Column:
    """Strip the markup, head, navigation and footer from an HTML page."""
    return regexp_replace(html, _MARKUP_PATTERN, "\n")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on weak labels."""
    docs = _read_documents(spark, data_dir)
    scored = train_toxicity(docs, read_table(spark, data_dir, "labels")).score(docs)
    return scored.select(
        "doc_id", _is_held_out_column(), "score", _predicted_label_column()
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the row retained for that group."""
    duplicates = find_exact_duplicates(_read_documents(spark, data_dir))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Documents have no URL, so ``source`` is the host and ``lang`` is the path."""
    docs = _read_documents(spark, data_dir)
    classifier = _train_quality_classifier(spark, data_dir)
    scored = site_quality.score_quality(
        docs, classifier, host=col("source"), path=col("lang")
    )
    return scored.select("*", _is_held_out_column(), _predicted_label_column())


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each web page's quality from its extracted text and the host and directory in its URL."""
    classifier = _train_quality_classifier(spark, data_dir)
    pages = read_table(spark, data_dir, "pages").select(
        col("page_id").alias("doc_id"),
        extract_page_text(col("html")).alias("text"),
        "url",
    )
    scored = site_quality.score_quality(
        pages, classifier, **site_quality.parse_url_site(col("url"))
    )
    return scored.withColumnRenamed("doc_id", "page_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 5, 2 and 1."""
    plan = mixing.plan_mixture(_read_documents(spark, data_dir), SOURCE_WEIGHTS)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's location and checksum."""
    output = output or new_scratch_path(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir),
        get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        output,
        EOS_TOKEN_ID,
    )
    return (
        read_token_documents(spark, output)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    return encode_with_digests(_read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's token count, digests for verifying the round trip, and SentencePiece ``ids``."""
    return encode_documents(
        docs, get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir), decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on removing passages of 50 bytes or more that occur in an earlier document."""
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking fingerprints within Hamming distance 4."""
    duplicates = simhash.find_near_duplicates(_read_documents(spark, data_dir))
    return duplicates.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's basic counts, and the quality rules that it breaks."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in quality_rules.BASE_RULES])
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality_rules.judge_documents(_read_documents(spark, data_dir))
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept", "failed_rules"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after scaling out to nine."""
    doc_sizes = corpus.texts(_read_documents(spark, data_dir)).select(
        "doc_id",
        (octet_length("text").cast("long") + 1).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = sharding.assign_shards(doc_sizes, sharding.even_topology(N_SHARDS))
    scaled_shard = sharding.locate_shard(
        col("row.doc_id"), sharding.even_topology(N_SHARDS + 1)
    )["shard"]
    return assigned.select(
        "row.*", "shard", "slot", scaled_shard.alias("grown_shard"), "region", "rack"
    )


def leading_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring bigrams and trigrams per language, among those occurring at least ten times."""
    ranked = top_collocations(
        find_collocations(_read_documents(spark, data_dir)), PHRASES_PER_LANGUAGE
    )
    renames = {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    return ranked.withColumnsRenamed(renames).select(
        "lang", "rank", "phrase", *renames.values(), "score"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.95, its group, and whether it is retained."""
    return find_similar_vectors(read_table(spark, data_dir, "embeddings"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _train_quality_classifier(
    spark: SparkSession, data_dir: str
) -> site_quality.QualityClassifier:
    return site_quality.train_quality_classifier(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def _is_held_out_column() -> Column:
    return corpus.is_held_out(col("doc_id")).alias("held_out")


def _predicted_label_column() -> Column:
    return (col("score") >= 0.5).cast("int").alias("predicted")
